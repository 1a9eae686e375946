"""Text quality: a byte-level convolutional network that reads whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshape.llm import bytecnn, wordbytes

#: Labelled rows that the network is fitted on, at most; picked by a hash of their id.
TRAINING_ROWS = 6000
#: Labelled texts of more bytes are not used for fitting, so that the sample fits one machine. They are scored.
TRAINING_TEXT_BYTES = 100_000
#: Documents scoring less are rejected.
KEEP_FROM = 0.3


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> bytecnn.ByteCnn:
    """Learn `labels.quality` (0 or 1) from at most `rows` labelled documents outside the held-out fifth.

    Rows without an id, a label or a text are left out. Without any usable row the network is untrained
    and gives every text about the same score.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.where(F.octet_length("text") <= TRAINING_TEXT_BYTES).select("doc_id", "text")
    sample = sorted({(r.doc_id, r.text, r.label) for r in texts.join(chosen, "doc_id").collect()})[:rows]
    if not sample:
        return bytecnn.new_model()
    return bytecnn.train([text.encode() for _, text, _ in sample], np.array([label for *_, label in sample]))


def score(text: Column, model: bytecnn.ByteCnn) -> Column:
    """Probability, from 0 to 1, that a text is of good quality. Null counts as the empty text."""

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [bytecnn.scores(model, data, offsets) for _, data, offsets in wordbytes.blocks(column)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]).astype(float))

    return scored(text)

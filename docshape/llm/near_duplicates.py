"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest values. Documents that
retain a value in common meet in that value's inverted list; the union of two sketches estimates their
similarity and sorts out most of them; the exact Jaccard similarity of the full sets decides.

Hot groups cost little: documents with equal sets count as one, each document enters only the lists of
its rarest retained values, and a list or group yields a spanning forest of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshape.llm.components import smallest_reachable
from docshape.llm.saved import saved
from docshape.llm.shingles import document_groups, exact_links, links_within, set_key, shingle_sets

#: Retained values of a sketch, and how many of the smallest make inverted lists.
SKETCH, LISTED = 32, 16
#: A document enters the lists of this many of its rarest LISTED values. Two documents of similarity 0.8 share
#: five or more of those 16 values but for 1 pair in 300,000, and then their 12 rarest have one in common.
RAREST = 12
#: Estimated similarity, in percent, from which sketches are taken further: over four standard errors below 80.
ESTIMATED = 50
#: Members from which an inverted list is linked without estimates, leaving all to the exact test.
LONG_LIST = 20_000


def signature(text: Column, words: int) -> Column:
    """(n_shingles, set_key, sketch) of a text's shingles. Equal sets have equal keys; the sketch ascends."""

    @F.arrow_udf("n_shingles long, set_key binary, sketch array<long>")
    def signed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, keys, sketches = [], [], [np.zeros(0, np.uint64)]
            for s in shingle_sets(column, words):
                sizes.append(len(s))
                keys.append(set_key(s))
                sketches.append(s[:SKETCH])
            ends = np.cumsum([len(s) for s in sketches], dtype=np.int32)
            flat = np.concatenate(sketches) ^ np.uint64(1 << 63)  # signed values in the same order
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, flat.view(np.int64))],
                ["n_shingles", "set_key", "sketch"])

    return signed(text)


def _sketches(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("sketch")
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, component_id, kept.

    Documents are linked if the Jaccard similarity of their word shingles is `percent` or more; component_id
    is the smallest id reachable over links, and kept marks the document that bears it. Words are runs of
    anything but blanks, with A-Z in lower case. A text of fewer words than a shingle is one shingle; null,
    empty and blank texts have none and stand alone. Rows that repeat an id and its text are all kept or all
    not. A row without an id takes the component of its equals, and is kept if no row of it has an id.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = source.select("doc_id", F.xxhash64("text").alias("text_hash"), signature(F.col("text"), words).alias("s"))
    signed = saved(signed.select("doc_id", "text_hash", "s.*"), "near_duplicates")
    sets = saved(signed.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("smallest"), F.min("text_hash").alias("text_hash"),
                 F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "near_duplicates")

    close = smallest_reachable(_similar_sketches(sets))
    links = exact_links(source, sets.drop("sketch"), close, words, percent)
    return document_groups(signed, sets, links).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _similar_sketches(sets: DataFrame) -> DataFrame:
    """Links between sets that share a rare retained value and look similar by their sketches."""
    listed = sets.select("set_key", F.explode(F.slice("sketch", 1, LISTED)).alias("part"))
    shared = listed.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    ranked = (listed.join(shared, "part", "left").groupBy("set_key")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "part"))).alias("values")))
    # A set that is listed whole shares four fifths of its values with any similar one.
    few = F.size("values") - F.ceil(F.size("values") * 0.8) + 1
    take = F.when(F.size("values") < LISTED, few).otherwise(RAREST).cast("int")
    rare = (ranked.select("set_key", F.explode(F.slice("values", F.lit(1), take)).alias("v"))
            .where("v.n > 1").select("set_key", "v.part", "v.n"))
    joined = rare.where(F.col("n") <= LONG_LIST).join(sets.select("set_key", "sketch"), "set_key").select("part", "set_key", "sketch")
    near = (joined.repartition("part").sortWithinPartitions("part")
            .mapInArrow(links_within(ESTIMATED, SKETCH, _sketches), "a binary, b binary"))
    long = rare.where(F.col("n") > LONG_LIST)
    heads = long.groupBy("part").agg(F.min("set_key").alias("b"))
    return near.union(long.join(heads, "part").select(F.col("set_key").alias("a"), "b"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns; of rows that repeat an id and
    its text, one. Documents without words are no duplicates of each other, and without an id either all of them stay."""
    alone = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    others, docs = docs.where(alone), docs.where(~alone)
    kept = near_duplicates(docs, words=words, percent=percent).where("kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    same = rows.id.eqNullSafe(kept.doc_id) & (rows.text_key == kept.text_hash)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"]).select("row.*").union(others)

"""Passages of benchmark items inside training documents, by winnowed fingerprints.

Both sides hash every run of `GRAM` words and keep the smallest hash of each window of consecutive runs.
Two texts that share `span` words share such a window whole, so they keep the same hash: no shared span of
that length is missed. Kept hashes are joined, and each hit is extended to the exact words in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshape.llm import wordbytes
from docshape.llm.saved import saved

#: Words in a hashed run.
GRAM = 7
#: The filter that spares the join most hashes of clean documents has 2 ** FILTER_BITS bits, however large the
#: benchmark: 1 MB.
FILTER_BITS = 23


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of a block of texts, and where each text's words begin."""
    for _, data, offsets in wordbytes.blocks(column):
        data = wordbytes.lower(data)
        found = wordbytes.find(data, offsets, wordbytes.LETTERS_AND_DIGITS)
        yield wordbytes.word_hashes(data, found), found.first


def _kept(hashes: np.ndarray, first: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash of each `span` words, and the index of the text it belongs to."""
    grams = wordbytes.gram_hashes(hashes, gram)
    windows = len(hashes) - span + 1
    if windows <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    smallest = grams[:windows].copy()
    for i in range(1, span - gram + 1):
        np.minimum(smallest, grams[i:i + windows], out=smallest)
    text = np.searchsorted(first, np.arange(windows), "right") - 1
    whole = np.arange(windows) + span <= first[text + 1]
    new = np.ones(windows, bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
    return smallest[whole & new], text[whole & new]


def _fingerprints(column: pa.Array, spans: list[int], known: np.ndarray | None = None) -> tuple[list[int], pa.ListArray]:
    """Number of words and distinct kept hashes of each text, for every length of span; only those in
    the filter `known`, if given."""
    counts, lists, total = [], [0], 0
    values = [np.zeros(0, np.uint64)]
    for hashes, first in _words(column):
        found = [_kept(hashes, first, min(GRAM, span), span) for span in spans]
        kept, text = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(2))
        if known is not None:
            at = kept.astype(np.uint64) >> np.uint64(64 - FILTER_BITS)
            seen = (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
            kept, text = kept[seen > 0], text[seen > 0]
        order = np.lexsort((kept, text))
        kept, text = kept[order], text[order]
        new = np.ones(len(kept), bool)
        new[1:] = (kept[1:] != kept[:-1]) | (text[1:] != text[:-1])
        values.append(kept[new].astype(np.uint64))
        counts.extend(np.diff(first).tolist())
        lists.extend((total + np.searchsorted(text[new], np.arange(1, len(first)))).tolist())
        total += int(new.sum())
    return counts, pa.ListArray.from_arrays(pa.array(lists, pa.int32()), np.concatenate(values).view(np.int64))


def _hits(document: str, items: list[str], span: int) -> tuple[int, list[int]]:
    """Words of the document inside an occurrence of any item's window, and which items have one."""
    hashes = next(_words(pa.array([document])))[0]
    hit, present = np.zeros(len(hashes) + 1, np.int64), []
    grams: dict[int, np.ndarray] = {}
    for i, item in enumerate(items):
        words = next(_words(pa.array([item])))[0]
        length = min(span, len(words))
        if length not in grams:
            grams[length] = wordbytes.gram_hashes(hashes, length)
        at = np.flatnonzero(np.isin(grams[length], wordbytes.gram_hashes(words, length)))
        if len(at):
            present.append(i)
            np.add.at(hit, at, 1)
            np.add.at(hit, at + length, -1)
    return int((np.cumsum(hit) > 0).sum()), present


def _text_key(text: Column) -> Column:
    """Two hashes of the text, so that results find their way back to it whatever its row's id."""
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, n_words, n_hit, item_ids.

    Words are runs of letters and digits with A-Z in lower case. Every `span` consecutive words of a
    benchmark item (item_id, text) are a window, as is the whole of a shorter item. n_hit counts the
    document's words inside occurrences of windows, and item_ids lists the items they come from, sorted as
    strings. Null and wordless texts have no words and no hits; items without words or id never match;
    an empty benchmark hits nothing. Repeated rows each get their own result.
    """
    spark = docs.sparkSession

    @F.arrow_udf("n_words long, hashes array<long>")
    def item_prints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes = [n for _, first in _words(column) for n in np.diff(first).tolist()]
            values = [_fingerprints(pa.array([t]), [min(span, n)])[1][0].as_py() if n else []
                      for t, n in zip(column.to_pylist(), sizes)]
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(values, pa.list_(pa.int64()))], ["n_words", "hashes"])

    items = saved(benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text", item_prints("text").alias("p"))
                  .select("item_id", F.col("text").alias("item_text"), "p.*").where("n_words > 0"), "decontamination")
    prints = items.select("item_id", "item_text", F.explode("hashes").alias("hash"))
    spans = sorted(r[0] for r in items.select(F.least("n_words", F.lit(span))).distinct().collect())
    # A set bit for the leading bits of each hash; the driver gets one row for each byte at most.
    cells = prints.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("cell")).distinct()
    bytes_ = cells.groupBy((F.col("cell") / 8).cast("int").alias("at")).agg(
        F.sum(F.pow(F.lit(2), F.col("cell") % 8)).cast("int").alias("bits")).toPandas()
    known = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    known[bytes_["at"]] = bytes_["bits"]
    shared = spark.sparkContext.broadcast(known)

    @F.arrow_udf("n_words long, hashes array<long>")
    def document_prints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            counts, hashes = _fingerprints(column, spans, shared.value)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), hashes], ["n_words", "hashes"])

    @F.arrow_udf("n_hit long, present array<int>")
    def extended(texts: pa.Array, item_texts: pa.Array) -> pa.Array:
        found = [_hits(t, i, span) for t, i in zip(texts.to_pylist(), item_texts.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int32()))],
                                          ["n_hit", "present"])

    marked = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), document_prints(F.col(text)).alias("p"))
    marked = saved(marked.select("doc_id", _text_key(F.col("text")).alias("text_key"), "p.*",
                                 F.when(F.size("p.hashes") > 0, F.col("text")).alias("text")), "decontamination")
    suspects = marked.where("text is not null").groupBy("text_key").agg(F.first("text").alias("text"), F.first("hashes").alias("hashes"))
    pairs = (suspects.select("text_key", F.explode("hashes").alias("hash")).join(prints, "hash")
             .select("text_key", "item_id", "item_text").distinct())
    grouped = pairs.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("item_id", "item_text"))).alias("items"))
    checked = (suspects.join(grouped, "text_key").withColumn("h", extended(F.col("text"), F.col("items.item_text")))
               .where("h.n_hit > 0")
               .select("text_key", "h.n_hit", F.array_distinct(F.transform("h.present", lambda i: F.col("items")[i]["item_id"])).alias("item_ids")))
    return marked.select("doc_id", "text_key", "n_words").join(saved(checked, "decontamination"), "text_key", "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True if a twentieth of the words or more are hit."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 13) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    hits = benchmark_hits(docs, benchmark, span).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    rows = docs.select(F.struct("*").alias("row"), _text_key(F.col("text")).alias("text_key"))
    return rows.join(hits.select("text_key").distinct(), "text_key", "left_anti").select("row.*")

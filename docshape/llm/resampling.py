"""Documents drawn so that they resemble a target corpus.

Every run of words falls into one of a fixed number of buckets. How much likelier a bucket is in the target
than in the documents is its gain, and the array of gains scores each document. Noise drawn from the
document's id makes the highest scores a weighted sample without replacement. Their cutoff is found by narrowing a
range of scores with exact counts over the saved scores, then a range of ids among the documents that tie there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshape.llm import wordbytes
from docshape.llm.saved import saved

BUCKETS = 10_000
#: Slices of a range that one job counts.
SLICES = 256


def _buckets(column: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of 1 to `longest` words of a block of texts, the text of each, and each text's number of words."""
    for _, data, offsets in wordbytes.blocks(column):
        data = wordbytes.lower(data)
        inside = wordbytes.LETTERS_AND_DIGITS[data]
        # One space stands for whatever lies between two words.
        keep = inside.copy()
        keep[1:] |= inside[:-1]
        offsets = np.append(0, np.cumsum(keep))[offsets]
        data = np.where(inside, data, 0x20).astype(np.uint8)[keep]
        found = wordbytes.find(data, offsets, wordbytes.LETTERS_AND_DIGITS)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
        buckets, texts = [], []
        for n in range(min(longest, len(text))):
            whole = text[n:] == text[:len(text) - n]
            start, end = found.start[:len(text) - n][whole], found.end[n:][whole]
            buckets.append(wordbytes.crc32(data, start, end) % BUCKETS)
            texts.append(text[n:][whole])
        none = [np.zeros(0, np.int64)]
        yield np.concatenate(buckets or none), np.concatenate(texts or none), np.diff(found.first)


def _bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """Occurrences in each bucket; a task sends one row for each bucket at most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, _, _ in _buckets(batch.column(0), longest):
                total += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS)
    for bucket, n in found:
        total[bucket] = n
    return total


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, text: str = "text") -> np.ndarray:
    """Thousandfold logarithm, rounded down, of how much likelier each bucket is in the target's texts."""
    s, t = (_bucket_counts(df.select(text), longest) for df in (docs, target))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _reaching(rows: DataFrame, value: Column, want: int) -> tuple[int, int]:
    """The smallest bound that `want` rows or more do not exceed, and the number of rows below it."""
    rows = rows.select(value.cast("decimal(20,0)").alias("v"))
    low, high = map(int, rows.agg(F.min("v"), F.max("v")).first())
    below = 0
    while low < high:
        step = (high - low) // SLICES + 1
        part = F.floor((F.col("v") - low) / step).cast("int")
        counts = dict(rows.where(F.col("v").between(low, high)).groupBy(part.alias("part")).count().collect())
        for part in sorted(counts):
            if below + counts[part] >= want:
                low, high = low + part * step, min(high, low + (part + 1) * step - 1)
                break
            below += counts[part]
    return low, below


def _ranked(rows: DataFrame) -> DataFrame:
    """The rows with their rank: by falling score, then rising id. Ranges of the order are sorted side by side."""
    placed = (rows.repartitionByRange(F.desc("score"), F.asc("doc_id")).sortWithinPartitions(F.desc("score"), "doc_id")
              .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")))
    placed = saved(placed, "resampling")
    sizes = placed.groupBy("range").agg(F.count("*").alias("size"), F.min("place").alias("first"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("range", "first", before.alias("before"))
    return placed.join(F.broadcast(starts), "range").withColumn("rank", F.col("before") + F.col("place") - F.col("first") + 1)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    `percent` of the documents with `least_words` words or more are drawn; they have a rank from 1, the others null.
    Features are runs of 1 to `longest` words (letters and digits, A-Z in lower case); n_features counts them, weight
    sums their gains, and score adds the noise. Ids are whole numbers and decide between equal scores, the smaller first.
    Null and wordless texts have weight 0. Rows without an id have no score and are never drawn. Rows that repeat an id
    and its text count each for itself. An empty target makes frequent buckets weigh less.
    """
    gains = bucket_gains(docs, target, longest, text)

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros((3, 0), np.int64)]
            for buckets, texts, words in _buckets(column, longest):
                # Sums of whole numbers below 2 ** 53 are exact in doubles.
                weight = np.bincount(texts, gains[buckets], len(words)).astype(np.int64)
                parts.append(np.stack([words, np.bincount(texts, minlength=len(words)), weight]))
            yield pa.StructArray.from_arrays([pa.array(p) for p in np.concatenate(parts, 1)], ["n_words", "n_features", "weight"])

    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = docs.select(F.col(doc_id).cast("long").alias("doc_id"), weighed(F.col(text)).alias("w")).select("doc_id", "w.*")
    scored = saved(scored.withColumn("score", (F.col("weight") + noise).cast("long")), "resampling")
    result = ["doc_id", "n_features", "weight", "score", "rank"]

    able = scored.where((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    want = able.count() * percent // 100
    if not want:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(result)
    bound, above = _reaching(able, -F.col("score"), want)
    tied, _ = _reaching(able.where(F.col("score") == -bound), F.col("doc_id"), want - above)
    drawn = F.coalesce((F.col("n_words") >= least_words) & ((F.col("score") > -bound) | (F.col("score") == -bound) & (F.col("doc_id") <= tied)), F.lit(False))
    # Repeated rows can tie at the last place; the surplus stays undrawn.
    ranked = _ranked(scored.where(drawn)).withColumn("rank", F.when(F.col("rank") <= want, F.col("rank")))
    return ranked.select(result).union(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(result))

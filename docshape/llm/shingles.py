"""Sets of word shingles: made from texts, compared exactly, and grouped over links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshape.llm import wordbytes
from docshape.llm.components import smallest_reachable

#: Shingles of a group that one task compares; larger groups are compared block by block.
TOGETHER = 4_000_000


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle make one, no words none."""
    for _, data, offsets in wordbytes.blocks(column):
        data = wordbytes.lower(data)
        found = wordbytes.find(data, offsets, wordbytes.NOT_BLANK)
        hashes = wordbytes.word_hashes(data, found)
        grams = wordbytes.gram_hashes(hashes, words)
        for a, b in zip(found.first[:-1], found.first[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield wordbytes.gram_hashes(hashes[a:b], b - a) if b > a else grams[:0]


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that stand for a whole set."""
    return np.array([shingles.sum(), wordbytes.mix(shingles + np.uint64(1)).sum()]).tobytes()


def _groups(flat: np.ndarray, length: np.ndarray, percent: int, cut_at: int | None) -> np.ndarray:
    """For sets laid end to end, the first set that each is linked with, directly or through others.

    Every set is ascending. Sets of `cut_at` values are the smallest of a larger set: two of them are
    compared up to the lower of their last values, where both are complete.
    """
    codes = np.unique(flat, return_inverse=True)[1]
    start = np.cumsum(length) - length
    top = codes[start + length - 1]
    top = np.where(length == cut_at, top, len(flat)) if cut_at else np.full(len(length), len(flat))
    group, marked = np.full(len(length), -1), np.zeros(len(flat), bool)
    rest, rest_codes, rest_start = np.arange(len(length)), codes, start
    for seed in range(len(length)):
        if group[seed] >= 0:
            continue
        group[seed], reached = seed, [seed]
        while reached:
            x = reached.pop()
            free = group[rest] < 0
            if not free.any():
                return group
            if free.mean() < 0.8:
                rest_codes = rest_codes[np.repeat(free, length[rest])]
                rest = rest[free]
                rest_start = np.cumsum(length[rest]) - length[rest]
                free = np.ones(len(rest), bool)
            own = codes[start[x]:start[x] + length[x]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_codes], rest_start, dtype=np.int64)
            marked[own] = False
            upto = np.minimum(top[x], top[rest])
            below = length[rest] if top[x] == len(flat) else np.add.reduceat(rest_codes <= top[x], rest_start, dtype=np.int64)
            union = np.searchsorted(own, upto, "right") + below - common
            found = rest[free & (100 * common >= percent * union)]
            group[found] = seed
            reached.extend(found.tolist())
    return group


def links_within(percent: int, cut_at: int | None, sets: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]):
    """Links (a, b) within runs of equal `part`, for partitions sorted by it; a run may span batches."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            part, flat, length = (np.concatenate([h[i] for h in held]) for i in range(3))
            keys = [k for h in held for k in h[3]]
            a, b = [], []
            edges = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])
            at = np.append(0, np.cumsum(length))
            for i, j in zip(edges[:-1], edges[1:]):
                if j - i > 1:
                    group = _groups(flat[at[i]:at[j]], length[i:j], percent, cut_at)
                    for x in np.flatnonzero(group != np.arange(j - i)):
                        a.append(keys[i + x])
                        b.append(keys[i + group[x]])
            return pa.record_batch([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

        for batch in batches:
            for small in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                part = small.column("part").to_numpy()
                new = np.flatnonzero(part != (held[-1][0][-1] if held else part[0]))
                cut = int(new[0]) if len(new) else len(part)
                flat, length = sets(small)
                keys = small.column("set_key").to_pylist()
                at = int(length[:cut].sum())
                if cut:
                    held.append((part[:cut], flat[:at], length[:cut], keys[:cut]))
                if cut < len(part):
                    if held:
                        yield flush()
                    last = int(np.flatnonzero(part != part[-1])[-1]) + 1 if (part[cut:] != part[-1]).any() else cut
                    to = int(length[:last].sum())
                    if last > cut:
                        held = [(part[cut:last], flat[at:to], length[cut:last], keys[cut:last])]
                        yield flush()
                    held = [(part[last:], flat[to:], length[last:], keys[last:])]
        if held:
            yield flush()

    return linked


def exact_links(source: DataFrame, sets: DataFrame, close: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between similar sets among those that `close` puts in one group, from their whole texts."""

    def shingled(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = list(shingle_sets(batch.column("text"), words))
        return np.concatenate(found), np.array([len(s) for s in found])

    grouped = close.join(sets, close.node == sets.set_key)
    blocks = grouped.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TOGETHER).cast("int").alias("blocks"))
    # Each pair of blocks is a part, so that any two members of a large group meet in one.
    own, other = F.pmod(F.hash("set_key"), F.col("blocks")), F.col("other")
    parts = (grouped.join(blocks, "root").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("text_hash", "set_key", F.xxhash64("root", F.least(own, other), F.greatest(own, other)).alias("part")))
    texts = source.withColumn("text_hash", F.xxhash64("text")).join(
        parts.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"]).select("text_hash", "text")
    return (parts.join(texts, "text_hash").select("part", "set_key", "text").repartition("part").sortWithinPartitions("part")
            .mapInArrow(links_within(percent, None, shingled), "a binary, b binary"))


def document_groups(signed: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component_id) of every document, given links between its sets.

    `signed` has doc_id, text_hash, n_shingles and set_key of each document, `sets` the smallest doc_id of each set.
    Documents without words are not linked, so their component is their own id.
    """
    exact = smallest_reachable(links)
    members = sets.join(exact, sets.set_key == exact.node, "left").select(
        "set_key", "smallest", F.coalesce("root", "set_key").alias("root"))
    components = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = members.join(components, "root").select("set_key", "component_id")
    alone = signed.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"))
    return (signed.where("n_shingles > 0").join(members, "set_key")
            .select("doc_id", "text_hash", "n_shingles", "component_id").union(alone))

"""Groups of similar documents by a join on their rarest word n-grams.

All n-grams have one order, from rare to common. Two documents as similar as asked for must share one of the first
n-grams of both, so only these prefixes are joined. A pair goes on if the lengths of both sets, the places of
the shared n-gram and the spread of all n-grams over a few cells still allow enough in common, and is then
verified once, on the full sets.

An n-gram that many documents have in their prefixes, as copies of one text do, yields a chain through all of
them by size instead of their pairs. Whatever is similar among them lies in one chain and is verified too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshape.llm.components import smallest_reachable
from docshape.llm.saved import saved
from docshape.llm.shingles import document_groups, exact_links, set_key, shingle_sets

#: Counters that n-grams share by their leading bits, and how many travel in one row. They decide only on the order,
#: so sharing costs some speed and no link; their 4 million bytes are the same for any corpus.
COUNTER_BITS, SLICE = 22, 4096
#: Cells over which a set's n-grams are spread.
CELL_BITS = 6
#: Documents with an n-gram in their prefixes up to which all of their pairs are compared.
PAIRED = 32
#: An n-gram's leading bits and, in this many bits, the size of its set are one number: Spark sorts by one number much
#: faster than by two columns. N-grams that differ only in the bits left out add candidates, which are verified anyway.
SIZE_BITS = 24


def _counters(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _commonness(texts: DataFrame, words: int) -> np.ndarray:
    """For each counter, how common its n-grams are: five steps for each doubling."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            grams = [_counters(s) for s in shingle_sets(batch.column(0), words)]
            if grams:
                total += np.bincount(np.concatenate(grams), minlength=len(total)).astype(np.uint32)
        slices = total.reshape(-1, SLICE)
        seen = np.flatnonzero(slices.any(1))
        yield pa.record_batch([pa.array(seen), pa.array([slices[i].tobytes() for i in seen], pa.binary())], ["slice", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        steps = [np.minimum(5 * np.log2(1 + t), 255).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(steps, pa.binary())], ["slice", "counts"])

    schema = "slice long, counts binary"
    common = np.zeros(((1 << COUNTER_BITS) // SLICE, SLICE), np.uint8)
    for i, steps in texts.mapInArrow(counted, schema).repartition("slice").mapInArrow(summed, schema).collect():
        common[i] = np.frombuffer(steps, np.uint8)
    return common.ravel()


def _described(text: Column, words: int) -> Column:
    """(n_shingles, set_key, spread) of a text's set; spread counts its n-grams in each cell."""

    @F.arrow_udf("n_shingles long, set_key binary, spread binary")
    def described(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [(len(s), set_key(s), np.bincount((s >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=1 << CELL_BITS).astype(np.uint32).tobytes())
                    for s in shingle_sets(column, words)]
            sizes, keys, spreads = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(spreads, pa.binary())],
                                             ["n_shingles", "set_key", "spread"])

    return described(text)


def _prefixes(texts: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """(gram_size, rest, key_1, key_2): the rarest n-grams of each set with its size, how many n-grams it has from there on
    in the order, and the two halves of its key.

    A task sends equal sets once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for batch in batches:
            keys, grams, sizes = [], [], []
            for s in shingle_sets(batch.column(0), words):
                key = set_key(s)
                if len(s) and key not in sent:
                    sent.add(key)
                    order = np.argsort(shared.value[_counters(s)], kind="stable")
                    grams.append(s[order[:len(s) - -(-percent * len(s) // 100) + 1]])
                    keys.append(key)
                    sizes.append(len(s))
            if keys:
                length = np.array([len(g) for g in grams])
                place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                own = np.repeat(np.arange(len(keys)), length)
                size = np.array(sizes)[own]
                gram = np.concatenate(grams).view(np.int64) >> SIZE_BITS << SIZE_BITS
                halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)[own]
                columns = [gram | np.minimum(size, (1 << SIZE_BITS) - 1), size - place, halves[:, 0], halves[:, 1]]
                yield pa.record_batch([pa.array(c) for c in columns], ["gram_size", "rest", "key_1", "key_2"])

    return texts.mapInArrow(listed, "gram_size long, rest long, key_1 long, key_2 long")


def _candidates(percent: int):
    """Pairs (a, b, chained) of sets in rows sorted by n-gram and size."""

    def paired(rows: pa.Table, long: np.ndarray) -> pa.RecordBatch:
        gram_size, rest, *halves = (rows.column(c).to_numpy() for c in ("gram_size", "rest", "key_1", "key_2"))
        # Sizes too large for their bits count as the largest that fits, which only lets more pairs through.
        gram, n = gram_size >> SIZE_BITS, gram_size & ((1 << SIZE_BITS) - 1)
        found = []
        for k in range(1, min(PAIRED, len(gram))):
            a = np.flatnonzero(gram[k:] == gram[:-k])
            if not len(a):
                break
            b = a + k
            near = 100 * n[a] >= percent * n[b]
            a, b = a[near], b[near]
            # The first n-gram in common has at most the rest of the shorter list in common after it.
            enough = (100 + percent) * np.minimum(rest[a], rest[b]) >= percent * (n[a] + n[b])
            keep = long[a] if k == 1 else np.zeros(len(a), bool)
            keep = keep | ~long[a] & enough
            found.append(np.stack([a[keep], b[keep]]))
        a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        keys = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(x), [None, pa.py_buffer(np.stack([h[x] for h in halves], 1).tobytes())])
                .cast(pa.binary()) for x in (a, b)]
        return pa.record_batch([*keys, pa.array(long[a])], ["a", "b", "chained"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_long = None, False
        for batch in batches:
            rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            gram = rows.column("gram_size").to_numpy() >> SIZE_BITS
            if not len(gram):
                continue
            starts = np.append(0, np.flatnonzero(gram[1:] != gram[:-1]) + 1)
            length = np.diff(np.append(starts, len(gram)))
            many = length > PAIRED
            many[0] |= held_long
            end = len(gram) if many[-1] else starts[-1]
            yield paired(rows.slice(0, end), np.repeat(many, length)[:end])
            # The last n-gram may go on: a chain goes on from its last row, pairs wait for all rows.
            held_long = bool(many[-1])
            held = rows.slice(len(gram) - 1 if held_long else starts[-1]).combine_chunks()
        if held is not None and not held_long:
            yield paired(held, np.zeros(held.num_rows, bool))

    return found


def _may_overlap(percent: int):
    """Whether the cells of two sets leave room for enough n-grams in common."""

    @F.arrow_udf("boolean")
    def room(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(-1, 1 << CELL_BITS).astype(np.int64) for x in (a, b))
        return pa.array((100 + percent) * np.minimum(a, b).sum(1) >= percent * (a.sum(1) + b.sum(1)))

    return room


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked if the Jaccard similarity of their sets of `words`-grams is `percent` or more; component_id is the
    smallest id reachable over links. Words are runs of anything but blanks, with A-Z in lower case. A text of fewer words
    is one n-gram; null, empty and blank texts have none and stand alone. Rows that repeat an id or a text each get a row;
    rows without an id take the component of their equals.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = saved(source.select("doc_id", F.xxhash64("text").alias("text_hash"), _described(F.col("text"), words).alias("s"))
                   .select("doc_id", "text_hash", "s.*"), "ngram_join")
    sets = saved(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("smallest"), F.min("text_hash").alias("text_hash"),
        F.first("n_shingles").alias("n_shingles"), F.first("spread").alias("spread")), "ngram_join")

    texts = source.select("text")
    prefixes = _prefixes(texts, _commonness(texts, words), words, percent)
    pairs = (prefixes.repartition(F.shiftright("gram_size", SIZE_BITS)).sortWithinPartitions("gram_size").mapInArrow(_candidates(percent), "a binary, b binary, chained boolean")
             .where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("chained").alias("chained")))
    pairs = saved(pairs, "ngram_join")
    spread = [sets.select(F.col("set_key").alias(c), F.col("spread").alias(f"{c}_spread")) for c in "ab"]
    checked = (pairs.where("not chained").join(spread[0], "a").join(spread[1], "b")
               .where(_may_overlap(percent)("a_spread", "b_spread")).select("a", "b"))
    close = smallest_reachable(pairs.where("chained").select("a", "b").union(checked))
    links = exact_links(source, sets.drop("spread"), close, words, percent)
    return document_groups(signed, sets, links).drop("text_hash")

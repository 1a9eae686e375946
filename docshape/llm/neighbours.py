"""Approximate nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions several times, each time at another angle and shift, and ordered
along a Hilbert curve. Spark cuts every ordering into key ranges of equal size. A query looks at the ranges
around its own place in each ordering; the windows merge, and exact distances rank what they hold.

How many ranges a window needs depends on the data: close groups of vectors need few, vectors without any
structure many. It is measured: for a sample of queries the true neighbours are found by comparing with all
vectors, and the window is the narrowest that holds the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshape.llm.saved import saved

#: Orderings, dimensions that each projects to, and bits of every coordinate.
ORDERINGS, DIMENSIONS, BITS = 4, 6, 5
#: Ranges that each ordering is cut into.
RANGES = 64
#: Vectors of a range that are compared at once; larger ranges are split into blocks.
BLOCK_ROWS = 8192
#: Rough distances held at once.
_PRODUCT_CELLS = 1 << 22
#: Vectors that scale the projections, and queries that measure the window, at most.
SCALING_ROWS, MEASURING_QUERIES = 5_000, 100
#: Share of true neighbours that the window must hold in the measurement.
RECALL = 0.96


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell coordinates (0 to 2 ** bits - 1) along the Hilbert curve through all cells."""
    x = cells.astype(np.int64).T.copy()
    side = 1 << (bits - 1)
    while side > 1:
        low = side - 1
        for i in range(len(x)):
            on = (x[i] & side) > 0
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        side >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, side = np.zeros_like(x[0]), 1 << (bits - 1)
    while side > 1:
        turn ^= np.where(x[-1] & side, side - 1, 0)
        side >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _closest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query id, vector id, distance) arrays of each query's k nearest vectors but its own, ties to smaller ids.

    One matrix product for many queries finds who can be among the k nearest, with room for its rounding;
    only for those is the distance computed exactly.
    """
    found, squares = [], np.square(vectors).sum(1)
    for at in range(0, len(queries), step := max(1, _PRODUCT_CELLS // len(vectors))):
        some, names = queries[at:at + step], query_ids[at:at + step]
        rough = squares - 2 * (some @ vectors.T)
        rough[ids == names[:, None]] = np.inf
        limit = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(some), np.inf)
        room = 1e-12 * vectors.shape[1] * (squares.max() + np.square(some).sum(1))
        for name, query, row, most in zip(names, some, rough, limit + room):
            near = np.flatnonzero((row <= most) & (ids != name))
            distance = np.sqrt(np.square(vectors[near] - query).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            found.append((np.full(len(best), name), ids[near[best]], distance[best]))
    return found


_FOUND = "query_id long, vec_id long, score double"


def _batch(found: list[tuple]) -> pa.RecordBatch:
    queries, ids, scores = ([np.concatenate([f[i] for f in found])] for i in range(3)) if found else ([np.zeros(0)] for _ in range(3))
    return pa.record_batch([pa.array(queries[0].astype(np.int64)), pa.array(ids[0].astype(np.int64)), pa.array(scores[0].astype(float))],
                           ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared: with an id, not null, not all zero, and with finite
    components only. Of several vectors with one id the smallest counts; of several lengths the most frequent."""
    good = F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & good).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = saved(rows, "neighbours")
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0))


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query. A pair found several times has one rank, so copies go after the ranking, where
    the rows are few and already lie together."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).distinct()


def _true_neighbours(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact neighbours of a bounded number of queries, by comparing them with all vectors."""
    asked = queries.select("vec_id", "embedding").collect()
    names = np.array([r.vec_id for r in asked], np.int64)
    matrix = np.array([r.embedding for r in asked], float)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(names):
                yield _batch(_closest(batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")), names, matrix, k))

    return _top(rows.mapInArrow(compared, _FOUND), k)


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The k nearest vectors found for each vector (vec_id, embedding) whose id is divisible by `every`.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; ties go
    to the smaller id. Other columns are ignored, and an empty table has no neighbours. See `usable` for
    vectors that take no part.
    """
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCALING_ROWS).toPandas()
    if len(sample) < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = np.stack(sample["embedding"]).astype(float)
    rng = np.random.default_rng(11)
    angles = [np.linalg.qr(rng.normal(size=(fitted.shape[1], fitted.shape[1])))[0][:, :DIMENSIONS] for _ in range(ORDERINGS)]
    scales = [np.sort(fitted @ a, axis=0) for a in angles]
    shifts = rng.uniform(0, 0.5, (ORDERINGS, angles[0].shape[1]))

    @F.arrow_udf("array<long>")
    def keys(ids: pa.Array, embedding: pa.Array) -> pa.Array:
        matrix, found = _matrix(embedding), []
        # Equal vectors are told apart by their ids, so that a range can end between them.
        tie = (ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        for angle, scale, shift in zip(angles, scales, shifts):
            flat = matrix @ angle
            share = np.stack([np.searchsorted(s, column) / len(s) for s, column in zip(scale.T, flat.T)], 1)
            cells = np.minimum((share + shift) / 1.5 * (1 << BITS), (1 << BITS) - 1)
            found.append(hilbert_keys(cells, BITS) << 20 | tie)
        return pa.FixedSizeListArray.from_arrays(np.stack(found, 1).ravel(), ORDERINGS).cast(pa.list_(pa.int64()))

    keyed = saved(rows.withColumn("keys", keys("vec_id", "embedding")), "neighbours")
    cuts = [i / RANGES for i in range(1, RANGES)]
    bounds = keyed.agg(*[F.percentile_approx(F.col("keys")[o], cuts, 10_000).alias(f"o{o}") for o in range(ORDERINGS)]).first()
    places = F.array(*[sum((F.col("keys")[o] > int(b)).cast("int") for b in bounds[o]) for o in range(ORDERINGS)])
    placed = saved(keyed.select("vec_id", "embedding", places.alias("places")), "neighbours")

    queries = placed.where(F.col("vec_id") % every == 0)
    measured = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURING_QUERIES)
    true = saved(_true_neighbours(rows, measured, k), "neighbours")
    pairs = (true.join(placed.select("vec_id", "places"), "vec_id")
             .join(queries.select(F.col("vec_id").alias("query_id"), F.col("places").alias("own")), "query_id"))
    apart = pairs.select(F.array_min(F.zip_with("places", "own", lambda a, b: F.abs(a - b))).alias("apart")).toPandas()["apart"]
    width = int(np.quantile(apart, recall, method="higher")) if len(apart) else RANGES

    blocks = max(1, -(-placed.count() // (RANGES * BLOCK_ROWS)))
    here = placed.select("vec_id", "embedding", F.posexplode("places").alias("ordering", "range"), F.lit(0).alias("asks"))
    here = here.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)))
    around = F.sequence(F.greatest(F.col("place") - width, F.lit(0)), F.least(F.col("place") + width, F.lit(RANGES - 1)))
    asking = (queries.select("vec_id", "embedding", F.posexplode("places").alias("ordering", "place"))
              .select("vec_id", "embedding", "ordering", F.explode(around).alias("range"), F.lit(1).alias("asks"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    together = here.unionByName(asking).withColumn("part", F.col("ordering") * RANGES * blocks + F.col("range") * blocks + F.col("block"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part's vectors come before the queries that look at them; only the vectors are held."""
        part, ids, held = None, [], []
        for batch in batches:
            parts, asks = batch.column("part").to_numpy(), batch.column("asks").to_numpy()
            names, matrix, found = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")), []
            edges = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])))
            for a, b in zip(edges, np.append(edges[1:], len(parts))):
                if parts[a] != part:
                    part, ids, held = parts[a], [], []
                if not asks[a]:
                    ids.append(names[a:b])
                    held.append(matrix[a:b])
                elif held:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    found += _closest(ids[0], held[0], names[a:b], matrix[a:b], k)
            yield _batch(found)

    found = (together.select("part", "asks", "vec_id", "embedding").repartition("part").sortWithinPartitions("part", "asks")
             .mapInArrow(searched, _FOUND))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")

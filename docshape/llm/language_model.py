"""Log-probabilities of texts under a log-bilinear neural model.

The model predicts units: each of the most frequent words is one, and all other words fall into groups by
their last bytes. Units are dealt to classes, and a unit's probability is that of its class times its own within
the class. Both are bilinear in a vector and the context of the token, which the tokens directly before it make
up, and are normalised in matrix products over many tokens. Noise-contrastive estimation learns the vectors: they tell
the true class and unit from ones drawn by frequency. Within its group a word has the share of its smoothed
count. Each partition of the training texts learns vectors, which are averaged; counts cover all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshape.llm import wordbytes
from docshape.llm.saved import saved

#: Words that are units of their own, and groups of the others.
FREQUENT, GROUPS = 2000, 1024
#: Groups that share a class, with the frequent words that end like theirs.
CLASS_GROUPS = 4
#: Length of vectors; tokens before a token that make up its context; tokens learned from and scored at once.
SIZE, BLOCK, BATCH, SCORED = 24, 32, 8192, 32768
#: Classes drawn as noise for all tokens of a batch, and units of its class drawn for each token.
NOISE, CLASS_NOISE = 64, 4
#: Words whose counts every task has at hand, at most (12 bytes each); the counts of rarer ones are joined.
AT_HAND = 400_000
#: Steps for each doubling of a count in which the most frequent words are sought.
STEPS = 32
#: Stands for the end of a text.
_END = np.uint64(1)


def _tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Token hashes of a block of texts, the group of each, and where each text's tokens begin."""
    for _, data, offsets in wordbytes.blocks(column):
        data = wordbytes.lower(data)
        found = wordbytes.find(data, offsets, wordbytes.NOT_BLANK)
        padded = np.concatenate([np.zeros(3, np.uint8), data]).astype(np.int64)
        length = found.end - found.start
        tail = padded[found.end + 2]
        for i in (1, 2):
            tail = tail * 257 + np.where(length > i, padded[found.end + 2 - i], 0)
        at = found.first[1:]
        hashes = np.insert(wordbytes.word_hashes(data, found), at, _END)
        groups = np.insert(tail * 2654435761 % (1 << 32) * GROUPS >> 32, at, 0)
        yield hashes, groups, found.first + np.arange(len(found.first))


@dataclass
class Model:
    """Weights and counts that scoring needs; its size does not depend on the corpus."""

    words: np.ndarray  # hashes of the frequent words, ascending; word i is unit GROUPS + i
    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray  # log share of each unit
    unit_class: np.ndarray | None = None  # none: units are classes of their own
    class_target: np.ndarray | None = None
    class_bias: np.ndarray = field(init=False)
    members: list[np.ndarray] = field(init=False)  # units of each class
    place: np.ndarray = field(init=False)  # of each unit among them

    def __post_init__(self) -> None:
        if self.unit_class is None:
            self.unit_class, self.class_target = np.arange(len(self.bias)), self.target
        n = len(self.class_target)
        self.class_bias = np.log(np.bincount(self.unit_class, np.exp(self.bias.astype(float)), n)).astype(np.float32)
        order, size = np.argsort(self.unit_class, kind="stable"), np.bincount(self.unit_class, minlength=n)
        self.members = np.split(order, np.cumsum(size)[:-1])
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)

    def units(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return groups
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, GROUPS + at, groups)

    def contexts(self, units: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Half the vector of the token before each token, and half the mean of the `before` tokens before it (none: zero)."""
        vectors = self.context[units]
        total = np.zeros((len(units) + 1, SIZE))
        np.cumsum(vectors, 0, out=total[1:])
        at = np.arange(len(units))
        mean = (total[at] - total[at - before]) / np.maximum(before, 1)[:, None]
        mean[1:] += vectors[:-1]
        mean[before == 0] = 0
        return (mean / 2).astype(np.float32)

    def log_probability(self, units: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's unit given its context."""
        result = np.empty(len(units))
        for early, a, b, before in _batches(first, SCORED):
            context, unit = self.contexts(units[early:b], before)[a - early:], units[a:b]
            scores = context @ self.class_target.T + self.class_bias
            own = scores[np.arange(b - a), self.unit_class[unit]] - np.log(np.exp(scores).sum(1))
            for members, rows in self.by_class(unit):
                scores = context[rows] @ self.target[members].T + self.bias[members]
                own[rows] += scores[np.arange(len(rows)), self.place[unit[rows]]] - np.log(np.exp(scores).sum(1))
            result[a:b] = own
        return result

    def by_class(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Members of each class of several units, and the positions of its tokens."""
        classes = self.unit_class[units]
        order = np.argsort(classes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(classes[order])) + 1):
            members = self.members[classes[rows[0]]]
            if len(members) > 1:
                yield members, rows


def _batches(first: np.ndarray, size: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Runs a:b of tokens, where the tokens that their contexts need begin, and how many each token from there has before it."""
    inside = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
    for a in range(0, len(inside), size):
        b, early = min(a + size, len(inside)), max(a - BLOCK, 0)
        yield early, a, b, np.minimum(np.minimum(inside[early:b], BLOCK), np.arange(b - early))


def _descend(weights: np.ndarray, square: np.ndarray, gradient: np.ndarray, rate: float = 0.05) -> None:
    """One step of Adagrad in place."""
    square += gradient * gradient
    weights -= rate * gradient / np.sqrt(square + 1e-6)


def _against_noise(context: np.ndarray, true: np.ndarray, noise: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of noise-contrastive estimation by the context, the true vectors and the noise vectors.

    The model tells each true vector from `size` that noise gives. The noise draws by the shares that are the biases too,
    so that these cancel and only what the context adds is learned. `noise` is either shared by all rows or has its own for each.
    """
    def chance(scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + size * np.exp(-scores))

    own = (chance((context * true).sum(1)) - 1)[:, None]
    if noise.ndim == 2:
        wrong = chance(context @ noise.T)
        return own * true + wrong @ noise, own * context, wrong.T @ context
    wrong = chance(np.einsum("ij,ikj->ik", context, noise))
    return own * true + np.einsum("ik,ikj->ij", wrong, noise), own * context, (wrong[:, :, None] * context[:, None, :]).reshape(-1, SIZE)


def _summed(rows: np.ndarray, gradient: np.ndarray, size: int) -> np.ndarray:
    """The sum of the gradients of each of `size` rows."""
    return np.stack([np.bincount(rows, column, size) for column in np.ascontiguousarray(gradient.T)], 1).astype(np.float32)


def _learn(model: Model, units: np.ndarray, first: np.ndarray, squares: list[np.ndarray], rng: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over some texts, in place."""
    share = np.exp(model.bias.astype(float))
    order = np.concatenate(model.members)
    upto = np.cumsum(share[order])
    size = np.array([len(m) for m in model.members])
    last = np.cumsum(size)
    begin, end = np.append(0, upto)[last - size], upto[last - 1]
    for early, a, b, before in _batches(first, BATCH):
        context, unit = model.contexts(units[early:b], before)[a - early:], units[a:b]
        classes = model.unit_class[unit]
        noise = model.unit_class[order[np.minimum(np.searchsorted(upto, rng.random(NOISE) * upto[-1]), len(order) - 1)]]
        own, true, wrong = _against_noise(context, model.class_target[classes], model.class_target[noise], NOISE)
        _descend(model.class_target, squares[0], _summed(np.concatenate([classes, noise]), np.concatenate([true, wrong]), len(size)))
        # Within its class a unit is told from others of that class.
        some = np.flatnonzero(size[classes] > 1)
        if len(some):
            low, high = begin[classes[some]], end[classes[some]]
            at = np.searchsorted(upto, low[:, None] + rng.random((len(some), CLASS_NOISE)) * (high - low)[:, None])
            noise = order[np.clip(at, (last - size)[classes[some]][:, None], last[classes[some]][:, None] - 1)]
            to_context, true, wrong = _against_noise(context[some], model.target[unit[some]], model.target[noise], CLASS_NOISE)
            own[some] += to_context
            _descend(model.target, squares[1], _summed(np.concatenate([unit[some], noise.ravel()]), np.concatenate([true, wrong]), len(order)))
        to_context = np.zeros((b - early + 1, SIZE), np.float32)
        # Every token takes its part in the contexts of the tokens after it.
        to_context[a - early:-1] = own / 2
        to_context[:-1][before == 0] = 0
        total = np.zeros((b - early + 1, SIZE))
        np.cumsum(to_context[:-1] / np.maximum(before, 1)[:, None], 0, out=total[1:])
        at = np.arange(b - early)
        ends = np.append(np.flatnonzero(before == 0)[1:], b - early)
        end = np.minimum(at + BLOCK + 1, ends[np.searchsorted(ends, at, "right")])
        to_vector = total[end] - total[at + 1] + to_context[1:]
        _descend(model.context, squares[2], _summed(units[early:b], to_vector, len(order)))


def _count(texts: DataFrame) -> DataFrame:
    """(hash, word_group, n) of every distinct token."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(h, return_index=True, return_counts=True) + (g,) for h, g, _ in _tokens(batch.column(0))]
            if parts:
                columns = [np.concatenate(c) for c in zip(*[(h.view(np.int64), g[i], n) for h, i, n, g in parts])]
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], ["hash", "word_group", "n"])

    return (texts.select("text").mapInArrow(counted, "hash long, word_group long, n long")
            .groupBy("hash").agg(F.first("word_group").alias("word_group"), F.sum("n").alias("n")))


def _most_frequent(counts: DataFrame) -> pd.DataFrame:
    """The counts from some step on, at most AT_HAND of them, by falling count.

    The number of words at each step tells where to begin, so that the driver gets no more than it keeps.
    """
    step = F.floor(F.log2("n") * STEPS)
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).toPandas()
    fit = sizes["step"][sizes["words"].cumsum() <= AT_HAND]
    found = counts.where(step >= int(fit.min())) if len(fit) else counts.where("false")
    return found.toPandas().sort_values(["n", "hash"], ascending=[False, True])


def _train(texts: DataFrame, model: Model) -> Model:
    """The mean of the models that each partition of the texts learns from the same start."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model, context=model.context.copy(), target=model.target.copy(), class_target=model.class_target.copy())
        squares, seen = [np.zeros(w.shape, np.float32) for w in (own.class_target, own.target, own.context)], 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for hashes, groups, first in _tokens(batch.column(0)):
                _learn(own, own.units(hashes, groups), first, squares, rng)
                seen += len(hashes)
        if seen:
            table = np.vstack([own.context, own.target, own.class_target])
            weights = pa.FixedSizeListArray.from_arrays(table.ravel().astype(float), SIZE)
            yield pa.record_batch([pa.array(np.arange(len(table))), weights.cast(pa.list_(pa.float64())),
                                   pa.array(np.full(len(table), float(seen)))], ["row", "weights", "seen"])

    rows = texts.select("text").mapInArrow(learned, "row long, weights array<double>, seen double")
    mean = [(F.sum(F.col("weights")[i] * F.col("seen")) / F.sum("seen")).alias(f"w{i}") for i in range(SIZE)]
    table = rows.groupBy("row").agg(*mean).orderBy("row").toPandas().to_numpy(np.float32)[:, 1:]
    if not len(table):
        return model
    context, target, class_target = np.split(np.ascontiguousarray(table), [len(model.bias), 2 * len(model.bias)])
    return replace(model, context=context, target=target, class_target=class_target)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are runs of anything but blanks, with A-Z in lower case, and one end of text each. base_score is
    the log10 probability of the text by smoothed token counts of the `training` texts, score that by the
    model trained on them. n_known counts tokens that the training texts hold. Null is the empty text, which
    has its end alone. Without training texts every token is unknown. Repeated rows each get their result.
    """
    training = training.select("text")
    counts = saved(_count(training), "language_model")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    hand = _most_frequent(counts)
    hashes, n = hand["hash"].to_numpy(np.int64).view(np.uint64), hand["n"].to_numpy(float)
    words = np.argsort(hashes[:FREQUENT])
    # Counts of the groups, without the words that are units of their own.
    grouped = counts.groupBy("word_group").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, kinds = np.zeros(GROUPS), np.zeros(GROUPS)
    tokens[grouped["word_group"]], kinds[grouped["word_group"]] = grouped["n"], grouped["v"]
    own = hand["word_group"].to_numpy(np.int64)[:FREQUENT]
    room = tokens - np.bincount(own, n[:FREQUENT], GROUPS) + 0.5 * (kinds - np.bincount(own, minlength=GROUPS) + 1)
    share = np.concatenate([room, n[:FREQUENT][words]])
    start = np.random.default_rng(7).normal(0, 0.3, (len(share), SIZE)).astype(np.float32)
    classes = np.concatenate([np.arange(GROUPS), own[words]]) // CLASS_GROUPS
    model = _train(training, Model(hashes[:FREQUENT][words], start, np.zeros_like(start), np.log(share / share.sum()).astype(np.float32),
                                   classes, np.zeros((GROUPS // CLASS_GROUPS, SIZE), np.float32)))

    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((model, hashes[order], n[order], np.log10(room)))
    whole = np.log10(total.n + 0.5 * (total.v + 1))

    @F.arrow_udf("n_tokens long, n_known long, base double, model double, rare array<long>")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, known, n, room = shared.value
        logs = np.log10(n + 0.5)
        for column in columns:
            sums, rare, ends, held = [], [np.zeros(0, np.uint64)], [0], 0
            for hashes, groups, first in _tokens(column):
                units = model.units(hashes, groups)
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                word = np.where(found, logs[at], 0) if len(known) else np.zeros(len(hashes))
                unit = model.log_probability(units, first) / np.log(10) + np.where(units < GROUPS, word - room[np.minimum(units, GROUPS - 1)], 0)
                sums.append(np.stack([np.diff(first), *[np.add.reduceat(v, first[:-1]) for v in (found.astype(float), word - whole, unit)]]))
                rare.append(hashes[~found])
                ends.extend((held + np.add.accumulate(np.add.reduceat((~found).astype(int), first[:-1]))).tolist())
                held = ends[-1]
            length, seen, base, own = np.concatenate(sums, 1) if sums else np.zeros((4, 0))
            yield pa.StructArray.from_arrays(
                [pa.array(length.astype(np.int64)), pa.array(seen.astype(np.int64)), pa.array(base), pa.array(own),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(rare).view(np.int64))],
                ["n_tokens", "n_known", "base", "model", "rare"])

    key = F.struct(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    marked = saved(docs.select("doc_id", key.alias("text_key"), scored("text").alias("s")).select("doc_id", "text_key", "s.*"), "language_model")
    rare = marked.where(F.size("rare") > 0).groupBy("text_key").agg(F.first("rare").alias("rare"))
    rare = (rare.select("text_key", F.explode("rare").alias("hash")).join(counts.select("hash", "n"), "hash", "left")
            .groupBy("text_key").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("known")))
    more = F.coalesce("more", F.lit(0.0))
    return marked.join(rare, "text_key", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("model") + more).alias("score"))

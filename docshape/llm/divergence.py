"""How far the sources of each language differ in the terms they use.

White space never lies within a term, so texts are first counted by the chunks between it. Most chunks are one term
with marks around it. Each distinct one of the others is split into terms once, and these are joined back to the counts.
A term that several chunks hold can occur in fewer documents than they do together: where that decides whether the
term is kept, its documents are counted.
Sources are compared on whole numbers (shares in billionths), so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshape.llm import wordbytes
from docshape.llm.saved import saved

#: Runs of letters; all characters beyond ASCII count as letters.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
#: The filter that spares the join most chunks of settled terms has 2 ** FILTER_BITS bits: 2 MB.
FILTER_BITS = 24
#: Terms times sources that a task compares at once.
CELLS = 1 << 20
#: Counts that a task gathers before it adds them up, and rows that it sends at once.
GATHERED, ROWS = 600_000, 50_000
#: Bytes of letters in lower case and of characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, tuple, np.ndarray, np.ndarray, np.ndarray]]:
    """For a block of texts: index of the first, bytes, and for each chunk its range, hash, text and whether it is one term.

    Chunks reach from their first letter to their last; those without letters are left out.
    """
    for at, data, offsets in wordbytes.blocks(column):
        data = wordbytes.lower(data)
        found, terms = wordbytes.find(data, offsets, wordbytes.NOT_BLANK), wordbytes.find(data, offsets, LETTERS)
        first, last = np.searchsorted(terms.start, found.start), np.searchsorted(terms.start, found.end) - 1
        some = first <= last
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))[some]
        words = wordbytes.Words(terms.start[first[some]], terms.end[last[some]], found.first)
        yield at, data, (words.start, words.end), wordbytes.word_hashes(data, words), text, (first == last)[some]


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Ascending byte ranges as strings."""
    bounds = np.append(np.stack([start, end], 1).ravel(), len(data))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces.take(pa.array(np.arange(len(start)) * 2)).cast(pa.binary()).cast(pa.string())


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _added_up(groups: pa.Table, parts: list[tuple], strings: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Counts of several blocks of texts, added up for each chunk of a source."""
    hashes, own, plain, held, n = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((own, hashes))
    begin = _runs(hashes[order], own[order])
    first = order[begin]
    held, n = (np.add.reduceat(c[order].astype(np.int64), begin) for c in (held, n))
    chunks = pa.concat_arrays(strings)
    for some in (slice(i, i + ROWS) for i in range(0, len(first), ROWS)):
        of = groups.take(pa.array(own[first[some]]))
        yield pa.record_batch([of.column("lang").combine_chunks(), of.column("source").combine_chunks(), chunks.take(pa.array(first[some])),
                               pa.array(plain[first[some]]), pa.array(held[some]), pa.array(n[some])], ["lang", "source", "chunk", "plain", "docs", "n"])


def _count_chunks(docs: DataFrame, least_docs: int) -> DataFrame:
    """(kind, lang, source, chunk, docs, n, lang_docs): for each source, documents that hold a chunk and its occurrences.

    lang_docs counts the documents of all sources of the language. The kind is `frequent` or `rare` for a chunk that is one
    term, by `least_docs`, and else `mixed`; each kind has files of its own.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.table({"lang": batch.column("lang"), "source": batch.column("source"), "row": np.arange(batch.num_rows)})
            groups = names.group_by(["lang", "source"]).aggregate([("row", "list")])
            group = np.empty(batch.num_rows, np.int32)
            members = groups.column("row_list").combine_chunks()
            group[members.flatten().to_numpy()] = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
            groups = groups.select(["lang", "source"]).combine_chunks()
            parts, strings, gathered = [], [], 0
            for at, data, (start, end), hashes, text, plain in _chunks(batch.column("text")):
                own = group[at + text]
                # The sort is stable, so that the texts of a chunk stay in order.
                order = np.lexsort((own, hashes))
                hashes, own, text = hashes[order], own[order], text[order]
                begin = _runs(hashes, own)
                if len(begin):
                    other = np.zeros(len(order), np.int32)
                    other[_runs(hashes, own, text)] = 1
                    back = np.argsort(order[begin])
                    first = order[begin][back]
                    strings.append(_strings(data, start[first], end[first]))
                    parts.append((hashes[begin][back], own[begin][back], plain[first], np.add.reduceat(other, begin)[back],
                                  np.diff(np.append(begin, len(order)))[back].astype(np.int32)))
                    gathered += len(begin)
                if gathered >= GATHERED:
                    yield from _added_up(groups, parts, strings)
                    parts, strings, gathered = [], [], 0
            if parts:
                yield from _added_up(groups, parts, strings)

    found = docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, chunk string, plain boolean, docs long, n long")
    # Tasks have added up their documents, so a frequent chunk has few rows; one exchange serves both sums.
    found = found.repartition("lang", "chunk").groupBy("lang", "source", "chunk", "plain").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    found = found.withColumn("lang_docs", F.sum("docs").over(Window.partitionBy("lang", "chunk")))
    kind = F.when(~F.col("plain"), "mixed").when(F.col("lang_docs") >= least_docs, "frequent").otherwise("rare")
    return saved(found.withColumn("kind", kind).drop("plain"), "divergence", "kind")


def _documents_with(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """(lang, term, docs) for the terms of some chunks (lang, chunk, term)."""

    @F.arrow_udf("int")
    def cell(chunk: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int32), *(_cells(hashes) for _, _, _, hashes, _, _ in _chunks(chunk))]))

    words = (chunks.select("chunk").distinct().select(cell("chunk").alias("cell")).distinct().groupBy(F.floor(F.col("cell") / 32).alias("at"))
             .agg(F.sum(F.pow(F.lit(2), F.col("cell") % 32)).cast("long").alias("bits")).toPandas())
    known = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    known[words["at"]] = words["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, data, (start, end), hashes, text, _ in _chunks(batch.column("text")):
                cells = _cells(hashes)
                some = np.flatnonzero(shared.value[cells >> 5] >> (cells & 31).astype(np.uint32) & 1)
                yield pa.record_batch([batch.column("lang").take(pa.array(at + text[some])), _strings(data, start[some], end[some]),
                                       pa.array(document + at + text[some])], ["lang", "chunk", "document"])
            document += batch.num_rows

    rows = docs.select("lang", "text").mapInArrow(held, "lang string, chunk string, document long")
    return rows.join(chunks, ["lang", "chunk"]).select("lang", "term", "document").distinct().groupBy("lang", "term").agg(F.count("*").alias("docs"))


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def _share(n: str, total: str, kept: str) -> Column:
    """Smoothed share of a count in billionths, rounded down, plus one; decimals hold every step."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 2 as decimal(20,0)) div cast({total} + 2 * greatest({kept}, 1) as decimal(20,0))")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): distance of every two sources of a language over all of its kept terms.

    The result has a row for each pair of sources, so their list is small beside it and every task has it.
    """
    absent: dict[str, dict[str, int]] = {}
    for lang, source, share in groups.select("lang", "source", _share("0", "total", "kept")).collect():
        absent.setdefault(lang, {})[source] = share
    shared = counts.sparkSession.sparkContext.broadcast(absent)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {lang: sorted(sources) for lang, sources in shared.value.items()}
        place = {lang: {s: i for i, s in enumerate(sources)} for lang, sources in names.items()}
        rest = {lang: np.array([shared.value[lang][s] for s in sources]) for lang, sources in names.items()}
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, has_term = np.array(batch.column("lang").to_pylist(), object), np.diff(batch.column("shares").offsets.to_numpy()) > 0
            for lang in set(langs):
                sums = total.setdefault(lang, np.zeros((len(rest[lang]),) * 2, np.int64))
                rows = np.flatnonzero((langs == lang) & has_term)
                step = max(1, CELLS // len(rest[lang]))
                for some in (rows[i:i + step] for i in range(0, len(rows), step)):
                    terms = batch.column("shares").take(pa.array(some))
                    at = np.repeat(np.arange(len(some)), np.diff(terms.offsets.to_numpy()))
                    held = terms.flatten()
                    shares = np.tile(rest[lang], (len(some), 1))
                    shares[at, [place[lang][s] for s in held.field("source").to_pylist()]] = held.field("share").to_numpy()
                    for i in range(shares.shape[1]):
                        own = shares[:, i:i + 1]
                        sums[i] += ((own - shares) ** 2 // (own + shares)).sum(0)
        for lang, sums in total.items():
            a, b = np.nonzero(~np.eye(len(sums), dtype=bool))
            own = np.array(names[lang], object)
            yield pa.record_batch([pa.array([lang] * len(a), pa.string()), pa.array(own[a], pa.string()), pa.array(own[b], pa.string()), pa.array(sums[a, b])],
                                  ["lang", "source", "item", "value"])

    terms = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("shares")).drop("term")
    # A row without terms for each language, so that its sources are listed even if it keeps no term.
    terms = terms.union(groups.select("lang", F.array().cast(terms.schema["shares"].dataType)).distinct())
    return (terms.mapInArrow(compared, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """One row per finding: lang, source, part, item, value, rank.

    Part `pair` gives the distance of a source to each other source of its language; part `term` the `top` terms that
    set it off most from its language as a whole. A language keeps the terms that `least_docs` of its documents hold.
    Terms are runs of letters, with A-Z in lower case. A null text, lang or source counts as the empty string; every
    source that occurs is compared, also one without any term. Rows that repeat a document are documents of their own.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    chunks = _count_chunks(docs, least_docs)
    frequent, rare = (chunks.where(F.col("kind") == k).withColumnRenamed("chunk", "term") for k in ("frequent", "rare"))
    mixed = chunks.where("kind = 'mixed'")
    terms = mixed.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(f"({TERM})"), 1)).alias("term"))
    mixed = saved(mixed.join(terms, "chunk"), "divergence")

    # A term's documents are as many as its plain chunk's at least, and as all of its chunks' at most.
    sure = saved(frequent.select("lang", "term").distinct(), "divergence")
    open_ = (mixed.groupBy("lang", "term").agg(F.sum("docs").alias("more")).join(sure, ["lang", "term"], "left_anti")
             .join(rare.select("lang", "term", "lang_docs"), ["lang", "term"], "left").distinct().where(F.col("more") + F.coalesce("lang_docs", F.lit(0)) >= least_docs).select("lang", "term"))
    open_ = saved(open_, "divergence")
    held = mixed.select("lang", "chunk", "term").distinct().join(open_, ["lang", "term"]).union(open_.select("lang", "term", "term"))
    counted = _documents_with(docs, saved(held.select("lang", "chunk", "term"), "divergence")).where(F.col("docs") >= least_docs).select("lang", "term")
    counted = saved(counted, "divergence")
    kept = saved(sure.union(counted), "divergence")

    # Frequent plain terms need no look-up.
    columns = ["lang", "source", "term", "n"]
    others = rare.select(columns).join(counted, ["lang", "term"]).union(mixed.select("lang", "term", "source", "n").join(kept, ["lang", "term"]))
    counts = frequent.select(columns).union(others.select(columns))
    counts = saved(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "divergence")
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")))
    groups = saved(groups, "divergence")
    counts = saved(counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "kept")), "divergence")

    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    usual = (counts.groupBy("lang", "term", "kept").agg(F.sum("n").alias("lang_n")).join(whole, "lang")
             .select("lang", "term", _share("lang_n", "lang_total", "kept").alias("usual")))
    marked = counts.join(usual, ["lang", "term"]).where("share > usual").select("lang", "source", F.col("term").alias("item"), _distance("share", "usual").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pairs(counts, groups).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(marked.withColumn("part", F.lit("term")).select(columns))

"""Similarity join, source divergence and resampling on made-up rows, against brute force."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docshape.llm import resampling, wordbytes
from docshape.llm.components import smallest_reachable
from docshape.llm.divergence import source_divergence
from docshape.llm.ngram_join import PAIRED, SIZE_BITS, _candidates, similar_documents
from docshape.llm.resampling import resample

# Texts made up for these tests, odd ones included.
ODD = [None, "", " ", "\n\t ", "a", "A", "a b c d e", "a b c d e f", "é ñ 中文 ٣٤ \U0001f600 x\u0085y", "\x00\x1c' it's", "word " * 3000, "x" * 5000, "a", "a"]


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def _texts(rng, n):
    """Texts over few words, with groups of copies that differ in some words."""
    words = ["zero", "One", "two,", "two.", "three", "it's", "Übung", "naïve", "x1y"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    texts = []
    for _ in range(n):
        base = rng.choice(words, rng.integers(3, 80)).tolist()
        for _ in range(rng.integers(1, 5)):
            copy = list(base)
            for at in rng.integers(0, len(copy), rng.integers(0, 3)):
                copy[at] = str(rng.choice(words))
            texts.append(" ".join(copy))
    return texts


def _groups(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 50), (1, 90)])
def test_similar_documents_equal_the_comparison_of_all_pairs(spark, words, percent):
    rng = np.random.default_rng(words)
    base = rng.choice([f"v{i}" for i in range(500)], 60).tolist()
    # More near copies of one text than have their pairs compared.
    many = [" ".join(base[:i] + [f"u{i}"] + base[i + 1:]) for i in range(50)]
    texts = ODD + _texts(rng, 60) + many
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(5)
    assert sorted(map(tuple, similar_documents(docs, words=words, percent=percent).collect())) == _groups(texts, words, percent)


@pytest.mark.parametrize("n", [2, PAIRED + 8])
def test_similar_sets_meet_whatever_their_size(n):
    """Sets that share one n-gram, as rows sorted by one number; the large ones don't fit in its bits for sizes."""
    for smallest in [100, (1 << SIZE_BITS) - 5, 1 << (SIZE_BITS + 2)]:
        sizes = [smallest + i % 10 if smallest >> SIZE_BITS else smallest + i // 4 for i in range(n)]
        at = [-7 << SIZE_BITS | min(s, (1 << SIZE_BITS) - 1) for s in sizes]
        rows = pa.record_batch([pa.array(c, pa.int64()) for c in [at, sizes, range(n), range(n)]], ["gram_size", "rest", "key_1", "key_2"])
        found = pa.Table.from_batches(_candidates(80)(iter([rows.slice(0, 1), rows.slice(1)]))).to_pydict()
        names = [np.array([i, i]).tobytes() for i in range(n)]
        assert {*zip(names, names[1:])} <= {*zip(found["a"], found["b"])}
        assert set(found["chained"]) == {n > PAIRED}


def test_no_documents_give_no_groups(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_hub_and_a_chain(spark):
    links = [(0, i) for i in range(2, 3000)] + [(i + 1, i) for i in range(10_000, 10_200)] + [(5, 5), (None, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in [0, *range(2, 3000)]}, **{i: 10_000 for i in range(10_000, 10_201)}}


def test_checksums_equal_the_librarys():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    start = np.array([0, 10, 10, 11, 100, 200, 300])
    end = np.array([0, 10, 11, 75, 165, 4000, 364])
    assert wordbytes.crc32(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


def _divergence(rows, least_docs, top):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        held[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    found = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (c[t] + 2) // total for t in kept]

        sources = {s: shares(c) for (of, s), c in counts.items() if of == lang}
        usual = shares(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, own in sources.items():
            pairs = sorted((-sum(map(distance, own, p)), s.encode()) for s, p in sources.items() if s != source)
            terms = sorted((-distance(p, q), t.encode()) for t, p, q in zip(kept, own, usual) if counts[lang, source][t] and p > q)[:top]
            found += [(lang, source, part, name.decode(), -value, i + 1)
                      for part, ranked in (("pair", pairs), ("term", terms)) for i, (value, name) in enumerate(ranked)]
    return sorted(found)


def test_source_divergence_equals_exact_arithmetic(spark):
    rng = np.random.default_rng(5)
    texts = ODD + _texts(rng, 150)
    # "two," and "two." are one term in two chunks; some langs keep no term.
    rows = [((None, "", "en", "de", "few")[int(rng.choice(5, p=[.1, .1, .4, .39, .01]))], (None, "", "a", "é", "hot")[int(rng.choice(5, p=[.1, .1, .1, .1, .6]))], t)
            for t in texts] + [("none", "a", None), ("none", "b", "once"), ("alone", "a", "once")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(4)
    for least_docs in (2, 10, 40):
        assert sorted(map(tuple, source_divergence(docs, least_docs, top=5).collect())) == _divergence(rows, least_docs, 5)
    assert source_divergence(docs.where("false")).count() == 0


def _resampled(rows, target, percent, longest, least_words):
    def features(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text).encode())
        return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    scored = []
    for i, words, f in found:
        chance = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in f)
        scored.append((i, words, len(f), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(chance)))))
    able = sorted((r for r in scored if r[0] is not None and r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = defaultdict(list)
    for rank, r in enumerate(able[:len(able) * percent // 100]):
        ranks[r].append(rank + 1)
    return sorted([(r[0], *r[2:], ranks[r].pop() if ranks[r] else None) for r in scored], key=repr)


@pytest.mark.parametrize("percent, longest, least_words", [(10, 1, 20), (37, 3, 1), (100, 2, 0), (1, 1, 5000)])
def test_resampling_equals_sorting_all_documents(spark, percent, longest, least_words):
    texts = ODD + _texts(np.random.default_rng(9), 80)
    # Rows without an id, and one document many times, so that equal rows meet the cutoff.
    rows = [*enumerate(texts), (None, texts[-1]), (None, "a"), *[(7_000_000_000_000, texts[-1])] * 40]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int").repartition(4)
    target = texts[20:30] + [None, "unseen words"]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest, least_words)
    assert sorted(map(tuple, got.collect()), key=repr) == _resampled(rows, target, percent, longest, least_words)


def test_resampling_of_nothing_or_towards_nothing(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(10)], "doc_id long, text string")
    assert resample(docs.where("false"), docs).count() == 0
    assert resample(docs, docs.where("false"), percent=50, least_words=1).where(F.col("rank").isNotNull()).count() == 5


def test_cutoff_found_by_exact_counts(spark):
    values = sorted(int(v) for v in np.random.default_rng(2).normal(0, 10**6, 500)) + [3 * 10**6] * 100
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for want in (1, 250, 500, 501, 600):
        bound, below = resampling._reaching(rows, F.col("v"), want)
        assert sum(v < bound for v in values) == below < want <= sum(v <= bound for v in values)

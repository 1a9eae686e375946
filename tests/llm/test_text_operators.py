"""Corpus operators on small made-up rows, against brute force, round trips and the tokenizer libraries."""

import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docshape.llm import bytecnn, decontamination, language_model, main_text, near_duplicates, quality
from docshape.llm.bpe_codec import ByteBpe, read_ranks
from docshape.llm.components import smallest_reachable
from docshape.llm.licences import SENTENCES, licences
from docshape.llm.neighbours import hilbert_keys, nearest_neighbours
from docshape.llm.pretokens import SPLIT_PATTERN
from docshape.llm.sharding import assign_shards, ring_owners
from docshape.llm.token_counts import token_counts

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")

# Texts made up for these tests, odd ones included.
ODD = [None, "", " ", "\n\t ", "a", "don't we'll 'tis I'VE", "  two  blanks\n\n\nlines ", "é ñ 中文 ٣٤ \U0001f600 x\u0085y z", "<|endoftext|> a<|endoftext|>",
       "\x00\x1c'", "word " * 3000, "x" * 5000, "a", "a"]


def _docs(spark, texts):
    """Documents with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in enumerate(texts)], "doc_id long, text string, hash string, n double").repartition(3)


def _lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


@needs_tokenizers
def test_ids_equal_the_rank_librarys_and_decode_to_the_text(spark):
    ranks = read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = ByteBpe(ranks)
    docs = _docs(spark, ODD).withColumn("ids", codec.encode(F.col("text")))
    for row in docs.select("text", "ids", codec.decode(F.col("ids")).alias("back"), codec.round_trip(F.col("text")).alias("r")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.back == row.r.decoded == (row.text or "").encode() and row.r.ids == row.ids


@needs_tokenizers
def test_token_counts_equal_the_librarys(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_file(path)
    for row in _docs(spark, ODD).select("text", token_counts(F.col("text"), definition).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))


def test_split_pattern_is_the_one_marked_by_characters():
    from docshape.llm.pretokens import boundaries
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("ab'stmdrevl 12  \n\t!.é\u0085'"), rng.integers(0, 20))) for _ in range(3000)]
    joined = "".join(texts)
    at = boundaries(np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, texts)]))
    got = [joined[a:b] for a, b in zip(at, [*at[1:], len(joined)])]
    assert got == [part for t in texts for part in regex.findall(SPLIT_PATTERN, t)]


def _components(texts, words, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a & b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = list(ODD)
    for size in (5, 12, 40, 200):
        base = [f"w{x}" for x in rng.integers(0, 500, size)]
        for _ in range(12):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    for words in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(_docs(spark, texts), words=words).collect()}
        assert [got[i] for i in range(len(texts))] == _components(texts, words, 80)


def test_one_of_each_group_of_near_duplicates_stays_with_its_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = _docs(spark, [text, text.upper(), text + " more", "other words", None, ""])
    kept = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id = 3")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert near_duplicates.without_near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (5, 5), (None, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {i: 200 for i in (200, 201, 202)}


def test_benchmark_hits_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    words = lambda n: [f"v{x}" for x in rng.integers(0, 300, n)]
    items = [words(n) for n in (30, 13, 14, 9, 3, 50)]
    texts = [*ODD, *[" ".join(words(40) + item + words(20)) for item in items], " ".join(items[0][:12]), " ".join(items[0][3:16]), " ".join(items[4] * 5)]
    bench = [(i, " ".join(w)) for i, w in enumerate(items)] + [(6, None), (7, ""), (None, "v1 v2")]
    found = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    got = {r.doc_id: r for r in decontamination.benchmark_hits(_docs(spark, texts), spark.createDataFrame(bench, "item_id int, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, present = found(text), set(), set()
        for name, item in bench:
            w = found(item) if name is not None else []
            n = min(13, len(w))
            for a in range(len(own) - n + 1) if n else ():
                if any(own[a:a + n] == w[b:b + n] for b in range(len(w) - n + 1)):
                    hit.update(range(a, a + n))
                    present.add(str(name))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(own), len(hit), sorted(present))
    none = decontamination.benchmark_hits(_docs(spark, texts), spark.createDataFrame([], "item_id int, text string"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_shards_are_even_and_a_further_one_moves_few_rows(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("other"), F.lit("x").alias("shard"))
    before, after = ({r.other: (r.shard, r.slot) for r in assign_shards(rows, n).collect()} for n in (10, 11))
    sizes = Counter(s for s, _ in before.values())
    assert len(before) == 20_000 and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for shard, slot in before.values():
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(before[i][0] != after[i][0] for i in before) < 0.4 * len(before)
    assert {p for p in ring_owners(11) if p[1] < 10} == set(ring_owners(10))
    assert assign_shards(rows.where("false"), 10).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    grant = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    source = "1. Redistributions of source code must retain the above copyright notice, this list of\nconditions and the following disclaimer.\n"
    binary = ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
              "documentation and/or other materials provided with the distribution.\n")
    texts = [grant + source + binary, source + binary + grant, "a heading\nReleased under the MIT License.\nmore", "I released it under the MIT licence", None, ""]
    got = {r.doc_id: r.licences for r in licences(_docs(spark, texts)).collect()}
    assert got == {0: ["BSD-2-Clause"], 1: [], 2: ["MIT"]}


def test_every_known_licence_sentence_is_found(spark):
    got = {r.doc_id: r.sentences for r in licences(_docs(spark, [wording for _, wording in SENTENCES])).collect()}
    assert got == {i: [sentence] for i, (sentence, _) in enumerate(SENTENCES)}


def test_gpl_notices_give_their_licence(spark):
    notice = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
              "the Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n")
    got = {r.doc_id: r.licences for r in licences(_docs(spark, [notice.format(";", ";", 2), notice.format(":", ",", 3)])).collect()}
    assert got == {0: ["GPL-2.0-or-later"], 1: ["GPL-3.0-or-later"]}


def test_licence_sentences_may_be_wrapped_between_comment_marks_and_unfinished_lines(spark):
    grant, keep = (w for s, w in SENTENCES if s in ("mit-grant", "mit-keep-notice"))
    wrapped = lambda mark, text: "".join(f"{mark} {line}\n" for line in textwrap.wrap(text, 60))
    # Source headers made up for the test.
    texts = [f"{m} Copyright (c) 2020 Ann\n{between}{wrapped(m, grant)}{m}\n{wrapped(m, keep)}code" for m in ("#", " *", "//") for between in ("", m + "\n")]
    got = {r.doc_id: r.licences for r in licences(_docs(spark, [*texts, "not " + grant + " " + keep])).collect()}
    assert got == {i: ["MIT"] if i < len(texts) else [] for i in range(len(texts) + 1)}


def test_full_licence_texts_and_notices_of_further_licences(spark):
    verbatim = "\n Everyone is permitted to copy and distribute verbatim copies\n of this license document, but changing it is not allowed.\n"
    gpl = "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n" + verbatim
    notice = ("{} is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n"
              "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.\n")
    expected = {
        # The text's own example of a notice does not make its document "or later".
        gpl + "How to Apply\n\n  Copyright (C) <year>  <name of author>\n\n" + notice.format("This program", "General", 3): ["GPL-3.0-only"],
        gpl + notice.format("Thing", "General", 3): ["GPL-3.0-or-later"],
        notice.format("This library", "Lesser General", 2.1): ["LGPL-2.1-or-later"],
        notice.format("This program", "Affero General", 3): ["AGPL-3.0-or-later"],
        "Apache License\nVersion 2.0, January 2004\n\n2. Grant of Copyright License. Subject to the terms and conditions of\nthis License, each Contributor hereby "
        "grants to You a perpetual,\nworldwide, non-exclusive, no-charge, royalty-free, irrevocable\ncopyright license to reproduce, prepare Derivative Works of,\n"
        "publicly display, publicly perform, sublicense, and distribute the\nWork and such Derivative Works in Source or Object form.\n": ["Apache-2.0"],
        "Mozilla Public License Version 2.0\n=====\n\n2.1. Grants\n\nEach Contributor hereby grants You a world-wide, royalty-free,\nnon-exclusive license:\n": ["MPL-2.0"],
        'Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE\nPUBLIC LICENSE ("AGREEMENT"). ANY USE': ["EPL-2.0"],
        "Released under CC0 1.0.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.\n": ["Unlicense"],
        "// SPDX-License-Identifier: AGPL-3.0-only\n": ["AGPL-3.0-only"],
    }
    got = {r.doc_id: r.licences for r in licences(_docs(spark, list(expected))).collect()}
    assert got == dict(enumerate(expected.values()))


def test_quality_is_learned_and_holds_on_unseen_texts(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("aeinorst"), rng.integers(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    bad = lambda: " ".join(word() + "$$$" for _ in range(60))
    texts = [good() if i % 3 else good() + bad() for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int")
    docs = _docs(spark, texts + ODD)
    model = quality.fit(docs, labels)
    rows = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held"), quality.score(F.col("text"), model).alias("s")).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.s <= 1 for r in rows)
    unseen = [(r.s >= quality.KEEP_FROM) == (r.doc_id % 3 > 0) for r in rows if r.held and r.doc_id < 600]
    assert np.mean(unseen) > 0.95
    assert isinstance(quality.fit(docs, labels.where("false")), bytecnn.ByteCnn)


def test_language_model_counts_and_beats_them_on_unseen_texts(spark):
    rng = np.random.default_rng(9)
    # Two made-up languages: which one a text is in shows in the words before.
    texts = [" ".join(f"{'xy'[i % 2]}{int(n)}" for n in rng.zipf(1.5, 200) % 500) for i in range(900)]
    docs = _docs(spark, texts + ODD)
    training = docs.where("doc_id % 4 > 0 or doc_id >= 900")
    got = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    count = Counter()
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", _lower(t)) + ["\n"]
    for i, t in enumerate(texts + ODD):
        if i % 4 or i >= 900:
            count.update(tokens(t))
    n, v = sum(count.values()), len(count)
    for i, t in enumerate(texts + ODD):
        base = sum(np.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens(t)), sum(w in count for w in tokens(t)), n)
        assert got[i].base_score == pytest.approx(base)
    unseen = range(0, 900, 4)
    assert sum(got[i].score for i in unseen) > sum(got[i].base_score for i in unseen) + 500


def test_language_model_is_normalised():
    rng = np.random.default_rng(2)
    weights = [rng.normal(size=(50, language_model.SIZE)).astype(np.float32) for _ in range(2)]
    model = language_model.Model(np.zeros(0, np.uint64), *weights, np.log(np.full(50, 0.02, np.float32)))
    history = rng.integers(0, 50, language_model.BLOCK)
    total = sum(np.exp(model.log_probability(np.append(history, u), np.array([0, language_model.BLOCK + 1]))[-1]) for u in range(50))
    assert total == pytest.approx(1, abs=1e-4)


def test_language_model_is_normalised_over_classes_after_few_words():
    rng = np.random.default_rng(3)
    weights = [rng.normal(size=(n, language_model.SIZE)).astype(np.float32) for n in (50, 50, 7)]
    model = language_model.Model(np.zeros(0, np.uint64), *weights[:2], np.log(np.full(50, 0.02, np.float32)), np.arange(50) % 7, weights[2])
    chances = [[np.exp(model.log_probability(np.array([*before, u]), np.array([0, len(before) + 1]))[-1]) for u in range(50)] for before in ([], [3], [3, 4], [4, 3])]
    assert np.sum(chances, axis=1) == pytest.approx(1, abs=1e-4)
    assert min(np.abs(np.subtract(a, b)).max() for i, a in enumerate(chances) for b in chances[:i]) > 1e-3


def test_language_model_uses_the_words_before_in_short_texts(spark):
    rng = np.random.default_rng(4)
    # Made-up texts of eight words, all of one of ten kinds that the first word shows.
    texts = [" ".join(f"{'abcdefghij'[i % 10]}{n}x" for n in rng.integers(0, 5, 8)) for i in range(60_000)]
    docs = _docs(spark, texts)
    rows = language_model.score_texts(docs.where("doc_id >= 59000"), docs.where("doc_id < 59000")).collect()
    assert np.mean([r.score - r.base_score for r in rows]) > 1


def test_main_text_leaves_out_what_surrounds_it():
    trees = main_text.train_extractor(200)
    # Pages made up for the test.
    page = ('<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>A &amp; b&nbsp; c<script>x</script><p>Sh.</p><div class="ad">Buy</div></article>'
            '<div class="comments"><p>I like this very much, thank you.</p></div><footer>&copy; me</footer></body>')
    assert main_text.extract(trees, [page, "", "<p"]) == ["Title\nA & b c\nSh.", "", ""]


def test_main_text_of_pages_without_telling_marks():
    trees = main_text.train_extractor()
    # Pages made up for the test.
    texts = ["The council approved the new budget on Monday after a long debate about roads.", "Several members asked for a second vote, which the chair refused.",
             "Work on the bridge begins in spring and should take nine months.", "Residents can read the full plan at the town hall until June."]
    title, blocks = "<h1>Bridge plan agreed</h1>", "".join(f"<p>{t}</p>" for t in texts)
    menu, foot = '<nav><ul><li><a href="/">Home</a></li><li><a href="/a">News</a></li></ul></nav>', "<footer><p>All rights reserved.</p></footer>"
    pages = [f"<html><body>{title}<div>{blocks}</div></body></html>", f"<html><body>{menu}<div>{title}{blocks}</div>{foot}</body></html>",
             f"<html><body>{menu}<main><section>{title}{blocks}</section></main>{foot}</body></html>", f"<html><body>{menu}{title}{blocks}{foot}</body></html>"]
    assert main_text.extract(trees, pages) == ["\n".join(["Bridge plan agreed", *texts])] * 4
    loose = ["<br>".join(texts), f"<body>{menu}{'<br><br>'.join(texts)}{foot}</body>"]
    assert main_text.extract(trees, loose) == [" ".join(texts)] * 2
    formula = f"<body><article>{title}<p>{texts[0]} So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article></body>"
    assert main_text.extract(trees, [formula]) == [f"Bridge plan agreed\n{texts[0]} So x=2 holds."]


def test_stages_keep_rows_and_columns_whose_names_clash(spark):
    rows = [(None, None, 1), (None, " ", 2), (None, None, 1), (1, "a passage of the benchmark", 3), (2, "some other words", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key int").withColumn("row", F.lit("x"))
    assert sorted(r.text_key for r in near_duplicates.without_near_duplicates(docs).collect()) == [1, 1, 2, 3, 4]
    benchmark = spark.createDataFrame([("q", "a passage of the benchmark")], "item_id string, text string")
    left = decontamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.text_key for r in left.collect()) == [1, 1, 2, 4]


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert sorted(hilbert_keys(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_nearest_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[500:700] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(frame, every=50).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 50):
        distance = np.sqrt(np.square(vectors.astype(float) - vectors[q].astype(float)).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        assert len(got[q]) == 10 and all(s == distance[i] for i, s in got[q])
        hits += len({i for i, _ in got[q]} & set(best.tolist()))
    assert len(got) == 30 and hits >= 0.9 * 300
    assert nearest_neighbours(frame.where("false")).count() == 0

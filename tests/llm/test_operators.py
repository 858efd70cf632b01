"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out accuracy."""

import collections
import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from closepass.llm import language, licenses, mixing, model, neighbours, packing, pages, quality, repeats, simhash
from closepass.llm.common import fold

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with nulls, empty and long texts, repeated rows and ids; `size` clashes with a result column."""
    rng = random.Random(5)
    shared, base = words(rng, 200), words(rng, 150)
    out = [(i, words(rng, rng.randint(1, 300)), "en" if i % 2 else "de", f"s{i % 3}", "x") for i in range(40)]
    out += [(100 + i, f"{words(rng, 30)} {shared}\n{words(rng, 9)}", "en", "s0", None) for i in range(4)]
    out += [(200 + i, base + " end" * i, "en", None, "x") for i in range(4)]
    out += [(300, None, None, None, None), (301, "", "en", "s1", "x"), (302, " \t\n", "en", "s1", "x"), (303, "é" * 500, "fr", "s2", "x"),
            (304, "ab " * 700, "en", "s2", "x"), (305, words(rng, 9000), "en", "s2", "x"), (None, words(rng, 40), "en", "s0", "x"),
            (1, "another text under a used id", "en", "s0", "x")]
    return out + out[:2]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_mix_meets_targets_and_repeats(docs, none, rows):
    found = mixing.mixed_amounts(mixing.mix_sources(docs, block_words=16)).collect()
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(r[0]), len(split(r[1]))) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in found))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mixed_amounts(mixing.mix_sources(docs, block_words=16)).collect()), key=str)
    assert mixing.mix_sources(none).count() == 0


def test_mix_keeps_documents_whole(docs, rows):
    found = collections.Counter(r.text for r in mixing.mixed_documents(docs).collect())
    assert found and found.keys() <= {r[1] for r in rows}


def test_targets_reshare_what_limits_cut_off(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 78.0, "b": 30.0, "c": 3.0, None: 0.0})


def test_near_duplicates_equal_brute_force(docs, none, rows):
    def plain(text):
        tokens = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + 4]), 42) for i in range(max(1, len(tokens) - 3))] if tokens else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    bits = [plain(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (bits[i] ^ bits[j]).bit_count() <= 4:
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], f"{b:016x}", least[g]) for r, b, g in zip(rows, bits, group, strict=True)), key=str)
    for limit in (4096, 3):
        found = simhash.near_duplicates(docs, group_limit=limit).select("doc_id", "fingerprint", "component_id").collect()
        assert sorted(map(tuple, found), key=str) == expected
    assert simhash.keep_one(docs).count() == len(set(group))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("limit", [8192, 2])
def test_repeats_equal_brute_force(docs, none, rows, limit, monkeypatch):
    length = 60
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for key, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        expected.append((key, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    whole = repeats.repeated_ranges
    monkeypatch.setattr(repeats, "repeated_ranges", lambda texts, length: whole(texts, length, limit))
    found = repeats.remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert repeats.remove_repeats(none, length).count() == 0


def test_pipeline_cuts_passages_of_over_50_words(spark):
    # Made-up documents that share passages of 51 short, 51 usual and 30 long words.
    rng = random.Random(6)
    short, usual = " ".join(rng.choices("abcdefgh", k=51)), " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(51))
    long = " ".join("".join(rng.choices("qrstuv", k=12)) for _ in range(30))
    rows = [(i, f"{i}a{i} {short} {i}b{i} {usual} {i}c{i} {long} {i}d{i}", "en", "s", 1) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {i: [f"{i}a{i}", f"{i}b{i}", f"{i}c{i}", *long.split(), f"{i}d{i}"] for i in range(2)}


def test_packing_keeps_every_token_and_leaves_no_gap(docs, none, rows):
    import os

    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for key, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(key, at // 512, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512)]
    found = packing.pack(docs, capacity=512).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    end = collections.Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end[r.sequence_id]
        end[r.sequence_id] += r.length
    assert max(end.values()) <= 512
    assert len(end) <= 1.05 * sum(end.values()) / 512 + 1
    assert packing.pack(none).count() == 0


def test_evolution_never_loses_a_piece():
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(80)]
    best = packing.evolve(lengths, 100, 1, None, 4, 30)
    assert sorted(itertools.chain(*best)) == list(range(80))
    assert max(sum(lengths[i] for i in held) for held in best) <= 100


def test_languages_and_spans(spark, none):
    # Made-up texts in two alphabets of syllables.
    rng = random.Random(3)
    rows = [(i, words(rng, 60, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(60)]
    mixed = words(rng, 30, "abcde") + " " + words(rng, 20, "vwxyz")
    extra = [(100, mixed, None), (101, None, "aa"), (102, "12 345", "aa"), (103, "привет мир", None)]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.learn_and_identify(docs, fold(F.col("doc_id")) == 0).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert [(s.lang, s.words) for s in found[100].spans] == [("aa", 30), ("zz", 20)]
    assert found[101].lang_pred == found[102].lang_pred == "und" != found[103].lang_pred
    assert language.learn_and_identify(none, F.lit(False)).count() == 0


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).round(2).tolist()
    rows = list(enumerate(vectors)) + [(i, vectors[20]) for i in range(400, 430)]
    odd = [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0, 2.0]), (None, vectors[1]), (0, vectors[0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10, limit=50).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = total = 0
    exact = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    for i in (i for i, _ in rows if i % 20 == 0):
        near = sorted(((-float(exact[i] @ v), j) for j, v in exact.items() if j != i))[:10]
        hits += len({j for _, j in near} & {j for j, _ in found[i]})
        total += 10
        assert found[i] == sorted(found[i], key=lambda x: (-x[1], x[0])) and len(found[i]) == 10
    assert hits / total >= 0.9
    assert not {500, 501, 502, 503} & found.keys()


def test_model_counts_and_beats_single_words(docs, none, rows):
    train = fold(F.col("doc_id")) != 1
    tokens = [(r[0], (r[1] or "").encode().lower().split() + [0]) for r in rows]
    fits = [zlib.crc32(str("" if key is None else key).encode()) % 5 != 1 for key, _ in tokens]
    counts = collections.Counter(w for (_, own), fit in zip(tokens, fits, strict=True) if fit for w in own)
    total = sum(counts.values())
    base = [sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own) for _, own in tokens]
    found = model.score(docs, train).collect()
    expected = sorted((str(key), fit, len(own), sum(counts[w] > 0 for w in own), total, round(b, 6))
                      for (key, own), fit, b in zip(tokens, fits, base, strict=True))
    assert sorted((str(r.doc_id), r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score <= 0 for r in found)
    assert sum(r.score for r in found if not r.train) > sum(r.base_score for r in found if not r.train)
    assert model.score(none, train).count() == 0


def test_model_has_every_ngram(docs, rows):
    texts = [(r[0], (r[1] or "").encode().lower().split() + [0]) for r in rows]
    fits = [zlib.crc32(str("" if key is None else key).encode()) % 5 != 1 for key, _ in texts]
    counts = collections.Counter(tuple(own[i:i + n]) for (_, own), fit in zip(texts, fits, strict=True) if fit
                                 for n in (1, 2, 3) for i in range(len(own) - n + 1))
    single = [n for gram, n in counts.items() if len(gram) == 1]

    def weight(history, word):
        if not history:
            return (counts[word,] - model.DISCOUNT if counts[word,] else model.DISCOUNT * len(single)) / sum(single)
        met, below = counts[history], weight(history[1:], word)
        left = model.NEW * met ** -model.FADE if met else 1
        return left * below + ((1 - left) * counts[*history, word] / met if met else 0)

    expected = [(str(key), round(sum(np.log10(weight(tuple(own[max(0, i - 2):i]), w)) for i, w in enumerate(own)), 5)) for key, own in texts]
    found = model.score(docs, fold(F.col("doc_id")) != 1).collect()
    assert sorted((str(r.doc_id), round(r.score, 5)) for r in found) == sorted(expected)


def test_model_knows_rare_phrases_in_a_large_corpus(spark):
    # Made-up texts: the phrase's words are far below one in ten thousand.
    phrase = "quartz violins hum"
    rows = [(0, words(random.Random(4), 60000)), (1, phrase), (2, phrase), (3, phrase), (4, "hum violins quartz")]
    found = {r.doc_id: r.score for r in model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3).collect()}
    assert found[3] > found[4] + 3


def test_page_text_without_frame(spark):
    # Made-up pages: a slogan without any telling markup repeats on each page of the site.
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><div class='x'>Buy our   soap</div>"
            "<div class='y'><p>Text {0} &amp; more<br>here<p>Second&nbsp;{0}</div><div class=comments>no</div><script>'</p>'</script></body>")
    rows = [(i, f"http://h/{i}", page.format(i), "x") for i in range(8)] + [(9, None, None, None), (10, "http://h/", "", ""), (11, "http://one", "<p>a<b>b", "")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {i: f"Text {i} & more here\nSecond {i}" for i in range(8)} | {9: "", 10: "", 11: "ab"}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}", "<body class=sidebar>{}", "<body><div class='content with-sidebar'>{}</div>", "<body><div class='widget'>{}</div>",
    "<body><form id=all>{}</form>", "<body><div><form>{}</form></div>", "<body>{}<div class=comments><article>no</article></div>"])
def test_wrappers_keep_the_article(spark, page):
    # Made-up pages.
    html = page.format("<article><header class='entry-header'><h1>Head</h1></header><p>Text</p><div class=share>no</div></article>")
    rows = spark.createDataFrame([(1, "http://h/", html)], "page_id long, url string, html string")
    assert [r.text for r in pages.main_text(rows).collect()] == ["Head\nText"]


def test_copies_of_a_page_are_no_frame(spark):
    # Made-up pages without any telling markup.
    rows = [(i, "http://h/", "<h1>Head</h1><p>One<p>Two") for i in range(20)] + [(20, "http://h/x", "<h1>Other</h1><p>Three")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: "Head\nOne\nTwo" for i in range(20)} | {20: "Other\nThree"}


def test_licenses_by_sentence_rules(spark, none):
    # Licence statements in made-up texts.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and so on.\n"
           "The above copyright notice and this permission notice shall be included in all copies.")
    texts = {1: "Prose. Licensed under the Apache License, Version 2.0. More prose.", 2: mit, 3: "A license to thrill.", 4: None, 5: "",
             6: "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.scan(docs).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "GPL-3.0"]}
    assert licenses.scan(none).count() == 0


@pytest.mark.parametrize("mark", [",", ";"])
def test_gpl_notice_names_its_version(mark):
    notice = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
              f"the Free Software Foundation{mark} either version 3 of the License, or\n(at your option) any later version.")
    for text in (notice, notice.replace("\n", " ")):
        assert licenses.licenses_of(licenses.known_sentences(text)) == ["GPL-3.0-or-later"]


def test_quality_counts_and_verdict(docs, none, rows):
    def plain(text):
        own, lines, again = split(text), (text or "").split("\n"), 0
        again = sum(1 for i, line in enumerate(lines) if line.split() and line in lines[:i])
        grams = collections.Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        covered = {j for i in range(len(own) - 4) if grams[tuple(own[i:i + 5])] > 1 for j in range(i, i + 5)}
        return len(own), sum(len(w.decode()) for w in own), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(covered)

    found = quality.judge(docs).collect()
    assert sorted((str(r.doc_id), *(r[c] for c in quality.COUNTS)) for r in found) == sorted((str(r[0]), *plain(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 5 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in found)
    assert quality.judge(none).count() == 0


def test_passages_take_one_python_worker_a_task(spark, docs, monkeypatch):
    plans, stage = {}, repeats.stage

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, purpose)

    monkeypatch.setattr(repeats, "stage", noted)
    repeats.remove_passages(docs, words=51, carry=("doc_id", "text"))
    assert plans["stretches"].count("MapInArrow") == 1

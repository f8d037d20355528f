"""Corpus operators against brute force on small made-up tables with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from furlong.llm import decontaminate, exact_dedup, language_model, languages, licences, quality, repeated_strings, tokenise, web_archive

SCHEMA = "doc_id long, text string, lang string, text_sha256 string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def made_up_texts() -> list[str | None]:
    """Made up for the tests: random words with copies, near copies, shared passages and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(60)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=40))
    texts += [f"{texts[k]} {passage}\n{texts[k + 1]}" for k in range(12)]
    for k in range(12):
        near = texts[k].split(" ")
        near[draw.randrange(len(near))] = "other"
        texts += [" ".join(near), f" {texts[k]}\t", texts[k].upper()]
    long = " ".join(draw.choices(words, k=9000))
    return [*texts, None, "", " \n\t", "one", "one two", "Ä b", "x" * 5000, "a " * 300, long, long + " end"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    assert by_id(exact_dedup.exact_copies(docs, bucket_keys=10), "keep_id", "group_size", "kept", "text_sha256") == want
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (1, "other", "y"), (2, "ab", "x"), (3, "c", "z"), (3, "c ", "z"), (4, "other", "y")]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(3))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b", "x"), (1, "other", "y"), (3, "c ", "z")]


def test_buckets_split_until_they_fit(spark):
    keys = spark.range(4000).selectExpr("cast(id * 16 as int) as cell", "id as key")
    found = exact_dedup.bucket_directory(keys, 100).collect()
    sizes = defaultdict(int)
    for row in found:
        sizes[row.bucket] += 1
    assert len(found) == 4000 and max(sizes.values()) <= 100 and len(sizes) >= 40


def test_archive_gives_back_every_record(spark):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/\r\n3", None), (4, "u", ""), (5, "u", "other")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert archive.payloads.count() == 3
    got = {r.page_id: r for r in web_archive.verified_records(archive).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for i, _, html in rows:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    records = {r.page_id: bytes(r.record) for r in web_archive.original_records(archive).collect()}
    assert records[2].endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and b"WARC-Type: revisit\r\n" in records[1]


def test_archive_of_pages_without_id(spark):
    rows = [(None, "u", "same"), (7, "u", "same"), (None, "u", "alone"), (None, "v", "alone")]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.verified_records(archive).collect()]
    assert sorted(got, key=str) == sorted([(None, 4, "revisit", 7), (7, 4, "response", None)] + 2 * [(None, 5, "response", None)], key=str)
    assert web_archive.verified_records(web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_contamination(spark, docs, texts):
    passage = texts[60].split(" ")[-30:]
    items = [(7, " ".join(passage)), (8, "one two"), (9, None), (10, "..."), (7, " ".join(passage)), (11, texts[3])]
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))

    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(str(i))
    want = {}
    for i, text in texts.items():
        w, hit, named = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    named |= found
                    hit |= set(range(k, k + size))
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        want[i] = (len(w), len(hit), len(named), digest, 0 < len(hit) and 20 * len(hit) >= len(w))
    got = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert by_id(got, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_proximity(spark):
    rows = [(1, "red x blue y green"), (2, "red " + "x " * 30 + "blue green"), (3, None)]
    postings = decontaminate.build_postings(spark.createDataFrame(rows, "doc_id long, text string"))
    phrases = decontaminate.phrase_terms(spark.createDataFrame([(5, "green blue red")], "item_id long, text string"))
    assert {r.doc_id for r in decontaminate.proximity_matches(postings, phrases, within=6).collect()} == {1}


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the rank file in TOKENIZER_DIR")
def test_chunks_encode_like_whole_texts(docs, texts):
    bpe, want = tokenise.encoder(RANKS), {}
    for i, text in texts.items():
        ids = bpe.encode_ordinary(text or "")
        want[i] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert by_id(tokenise.round_trip(docs, RANKS, chunk=700, overlap=60), "n_tokens", "ids_sha256", "decoded_sha256") == want
    tokens = tokenise.encode(docs, RANKS, chunk=700, overlap=60)
    parts = defaultdict(dict)
    for row in tokenise.decode(tokens, RANKS).collect():
        parts[row.doc_id][row.part] = bytes(row.bytes)
    assert {i: b"".join(p[k] for k in sorted(p)).decode() for i, p in parts.items()} == {i: t or "" for i, t in texts.items()}


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the rank file in TOKENIZER_DIR")
def test_repeated_long_rows_and_other_scripts_are_cut(spark):
    """Made up: long texts in Latin, Cyrillic and Han letters; two rows repeat, and two texts share an id."""
    latin, cyrillic, han = "one two, three " * 200, "раз два, три " * 200, "一二三，四五。" * 300
    rows = [(1, latin), (1, latin), (1, cyrillic), (2, han), (3, "x" * 3000), (3, "x" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = tokenise.chunks(docs, 700, 60)
    assert {r.doc_id for r in pieces.filter("parts = 1").collect()} == {3}
    bpe = tokenise.encoder(RANKS)
    want = [(i, len(bpe.encode_ordinary(t)), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    got = tokenise.round_trip(docs, RANKS, chunk=700, overlap=60).select("doc_id", "n_tokens", "decoded_sha256")
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_strings(docs, texts):
    for length in (20, 100):
        seen, want = set(), {}
        for i, text in texts.items():
            data = (text or "").encode()
            covered = np.zeros(len(data), bool)
            for k in range(len(data) - length + 1):
                if data[k : k + length] in seen:
                    covered[k : k + length] = True
                seen.add(data[k : k + length])
            want[i] = (int(covered.sum()), bytes(np.frombuffer(data, np.uint8)[~covered]))
        got = by_id(repeated_strings.remove_repeats(docs, length), "n_removed", "kept")
        assert {i: (n, bytes(kept)) for i, (n, kept) in got.items()} == want


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_rows_keep_their_text(spark, texts, partitions):
    rows = [(i, texts[i]) for i in range(75)]
    once = spark.createDataFrame(rows, "doc_id long, text string")
    twice = spark.createDataFrame(rows + rows, "doc_id long, text string").repartition(partitions)
    want = sorted(map(tuple, repeated_strings.remove_repeats(once, 20).collect()))
    assert sorted(map(tuple, repeated_strings.remove_repeats(twice, 20).collect())) == sorted(want + want)


def test_unit_probabilities_sum_to_one():
    model = language_model.LogBilinear.start(np.arange(1, 131) / np.arange(1, 131).sum())
    for far, near in ((0, 5), (129, 64)):
        chances = model.log_probabilities(np.full(130, far), np.full(130, near), np.arange(130))
        assert np.isclose((10.0**chances).sum(), 1, atol=1e-4)


def test_base_score_and_counts(spark, docs, texts):
    def tokens(text):
        return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    counts = Counter(t for i in texts if i % 3 for t in tokens(texts[i]))
    total = sum(counts.values())
    got = by_id(language_model.score_texts(docs, docs.filter("doc_id % 3 <> 0")), "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert len(got) == len(texts)
    for i, text in texts.items():
        n = [counts[t] for t in tokens(text)]
        base = sum(math.log10((k + 0.5) / (total + 0.5 * (len(counts) + 1))) for k in n)
        assert got[i][:3] == (len(n), sum(k > 0 for k in n), total)
        assert math.isclose(got[i][3], base, rel_tol=1e-9) and -math.inf < got[i][4] < 0


def test_model_learns_which_words_follow(spark):
    """Made up: two invented languages that never mix; context should tell them apart."""
    draw = random.Random(5)
    kinds = [[f"{c}{k}" for k in range(50)] for c in "ab"]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=2000))) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.score_texts(docs.filter("doc_id >= 300"), docs.filter("doc_id < 300").coalesce(1)).collect()
    assert len(scores) == 101 and {r.n_tokens for r in scores} == {2001, 1}
    long = [r for r in scores if r.n_tokens > 1]
    assert sum(r.score for r in long) > sum(r.base_score for r in long) + 0.1 * 2001 * len(long)


def test_quality_keeps_trusted_text(spark):
    draw = random.Random(9)
    words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(200)]
    good = [(i, "en", " ".join(draw.choices(words, k=120))) for i in range(300)]
    odd = [(300, "en", "|| ## " * 100), (301, None, "## ##"), (302, "en", None), (303, "xx", "")]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 2)] + [(300, 0)], "doc_id long, quality int")
    rated = by_id(quality.rate_quality(spark.createDataFrame(good + odd, "doc_id long, lang string, text string"), labels), "accepted")
    assert not rated[300][0] and not rated[301][0] and rated[302][0] and rated[303][0]
    assert len(rated) == 304 and sum(rated[i][0] for i in range(300)) >= 290


def test_quality_of_rare_languages_and_lengths(spark):
    """Made up: one trusted text in a rare language, none as long as some of the others, and junk."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(200)]
    rows = [(i, "en", " ".join(draw.choices(words, k=120))) for i in range(300)]
    rows += [(i, "xx", " ".join(draw.choices(words, k=120))) for i in range(300, 330)]
    rows += [(i, "en", " ".join(draw.choices(words, k=3000))) for i in range(330, 340)] + [(340, "yy", "|| ## " * 100)]
    labels = spark.createDataFrame([(i, 1) for i in range(301)], "doc_id long, quality int")
    rated = by_id(quality.rate_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels), "accepted")
    assert sum(rated[i][0] for i in range(300, 340)) >= 38 and not rated[340][0]


def test_quality_bounds_follow_each_language(spark):
    """Made up: a plain and a rich language; a rich text that claims to be in the plain one is out of place there."""
    draw = random.Random(8)
    plain = ["".join(draw.choices("aeinrst", k=4)) for _ in range(20)]
    rich = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]
    rows = [(i, "xx" if i % 2 else "en", " ".join(draw.choices(plain if i % 2 else rich, k=120))) for i in range(400)]
    rows += [(400, "xx", " ".join(draw.choices(rich, k=120))), (401, "en", " ".join(draw.choices(plain, k=120)))]
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    rated = by_id(quality.rate_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels), "accepted")
    assert not rated[400][0] and not rated[401][0] and sum(rated[i][0] for i in range(400)) >= 396


def test_quality_model_tells_all_characters_apart(spark):
    """Made up: a text all in capitals, which trusted text never has; each letter is read as itself, whatever its script."""
    draw = random.Random(12)
    words = ["".join(draw.choices("абвгдежз", k=4)) for _ in range(200)]
    rows = [(i, "ru", " ".join(draw.choices(words, k=120))) for i in range(300)] + [(300, "ru", " ".join(draw.choices(words, k=120)).upper())]
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    rated = by_id(quality.rate_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels), "accepted")
    assert all(rated[i][0] for i in range(300)) and not rated[300][0]


def test_quality_probabilities(spark, docs, texts):
    """Each context's probabilities sum to one over all characters, and joined grams score as held ones do."""
    data = "".join(t or "" for t in texts.values())
    trusted = docs.filter("doc_id < 60").select("doc_id")
    model = quality.probabilities(quality.count_grams(docs, trusted)).cache()
    assert model.agg({"seen": "sum"}).first()[0] == len(data)
    whole = by_id(quality.perplexities(docs, model), "perplexity")
    split = by_id(quality.perplexities(docs, model, held=500), "perplexity")
    assert {i: p for i, (p,) in split.items() if p} == pytest.approx({i: p for i, (p,) in whole.items() if p}, rel=1e-5)
    rows = [(i, "en", "abc" + chr(97 + i % 5)) for i in range(40)]
    few = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    after = quality.probabilities(quality.count_grams(few, few)).filter("head = 98").agg({"p": "sum"}).first()[0]
    assert 0.9 < after <= 1 + 1e-9


def test_toxic_text_is_not_trusted(spark):
    """Made up: texts of marks stand for toxic ones that are otherwise well written."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeinrst", k=4)) for _ in range(200)]
    rows = [(i, "en", " ".join(draw.choices(words if i < 100 else ["|#", "##"], k=120))) for i in range(110)]
    labels = spark.createDataFrame([(i, 1, int(i >= 100)) for i in range(109)], "doc_id long, quality int, toxic int")
    rated = by_id(quality.rate_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels), "accepted")
    assert all(rated[i][0] for i in range(100)) and not any(rated[i][0] for i in range(100, 110))


def test_page_languages(spark):
    known = [("en", "the cat and the dog went with them " * 5), ("de", "der hund und die katze gehen nicht " * 5), (None, "?")]
    pages = [(1, "http://x.org/en/1", "<html lang='en'><p>the dog and them</p>"), (2, "http://y.de/de/", "<p>die katze und der hund</p>"), (3, None, None)]
    docs = spark.createDataFrame(known, "lang string, text string")
    got = {r.page_id: r.language for r in languages.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert got[1] == "en" and got[2] == "de" and len(got) == 3


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/c/x", "no notice"), ("a/y", None), ("a/b/z", "text\nLicensed under CC BY-NC 4.0.\ntext"), ("w", "a licensed plumber came by yesterday"),
    ]
    got = {r.path: (r.licence, r.found_in) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c/x"] == ("Apache-2.0", "a/b") and got["a/y"] == ("MIT", "") and got["w"] == ("MIT", "")
    assert got["a/b/z"] == ("CC-BY-NC-4.0", "a/b/z") and got["LICENSE"] == ("MIT", "LICENSE")


def test_common_notices_are_found(spark):
    gnu = "This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version."
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify"
    apache = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    wanted = {
        "GPL-2.0 title": "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright (C) 1989", "GPL-2.0 header": gnu.format("General Public", 2),
        "GPL-3.0 header": gnu.format("General Public", 3), "AGPL-3.0 header": gnu.format("Affero General Public", 3), "MIT grant": mit, "Apache-2.0 header": apache,
        "AGPL-3.0 line": "Licensed under the GNU Affero General Public License, version 3",
        "CC-BY-4.0 prose": "We wrote this page last spring and all of it is licensed under CC BY 4.0 so that others can build on it for years to come.",
        "None prose": "The plumber had a driving licence and asked for permission to park by the free public house.",
    }
    found = licences.scan_licences(spark.createDataFrame(list(wanted.items()), "path string, text string")).collect()
    assert {r.path: str(r.licence) for r in found} == {path: path.split(" ")[0] for path in wanted}

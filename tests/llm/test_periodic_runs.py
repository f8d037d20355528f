"""Periodic runs against brute force over every start and period."""

import hashlib
import random
import re

import numpy as np

from furlong.llm import periodic_runs
from furlong.llm.words import SLICE_BYTES


def plain_runs(words):
    """(start, length, smallest period) of every maximal repetition of at least 12 words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Made up for the test: repetitions of many periods, nested, meeting and broken ones, and odd rows."""
    draw = random.Random(6)
    texts = []
    for _ in range(150):
        words = [draw.choice("ab" if draw.random() < 0.5 else "abcdefghij") for _ in range(draw.randint(1, 60))]
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(words))
            root = words[at : at + draw.randint(1, 50)]
            words[at:at] = (root * draw.randint(2, 9))[: draw.randint(2, 300)]
        texts.append(words)
    for r in (1, 2, 3, 4):  # two regions of one short period that meet out of step
        for rest in range(r):
            root = list("abcd"[:r])
            texts.append(root * (90 // r) + root[:rest] + ["x"] * draw.randint(0, 1) + root * (120 // r))
    texts.append(list("aab" * 30 + "ab" * 40 + "aab" * 50 + "a" * 100 + "b" + "a" * 100))
    a, b = ["a"], ["a", "b"]
    while len(b) < 600:
        a, b = b, b + a
    return [*texts, b]


def test_all_runs_are_found(spark):
    rows = [(i, " \n".join(words)) for i, words in enumerate(made_up_texts())]
    rows += [(1000, None), (1001, ""), (1002, "\t \n"), (1003, "one"), (1004, "É é " * 20), (0, rows[0][1])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.periodic_runs(docs).cache()
    got = {r.doc_id: r for r in found.collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_summary(found).collect()}
    assert found.count() == len(rows)
    for i, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        want = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want, (i, text)
        assert got[i].n_words == len(words) and got[i].collapsed == collapsed(words, want)
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (best[1] * 1000 // best[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed(words, want).encode()).hexdigest()
    assert sum(len(r.runs) for r in got.values()) > 500


def test_a_text_longer_than_its_pieces():
    draw = random.Random(1)
    root = [str(draw.randrange(10**9)) for _ in range(300_000)]
    words = root + root + ["end"] * 20
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    assert len(data) > 2 * SLICE_BYTES
    ((count, runs, text),) = periodic_runs._search(data, np.array([0, len(data)]))
    assert count == len(words) and [tuple(r.values()) for r in runs] == [(0, 600_000, 300_000), (600_000, 20, 1)]
    assert text.decode() == " ".join([*root, "end"])


def test_no_documents(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

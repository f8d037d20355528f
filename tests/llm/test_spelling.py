"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

from furlong.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(fold)])
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 10 * counts[word] else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(out, key=str)


def test_variants(spark):
    """Made up for the test: words over few letters, so that many are near, with steep counts and odd rows."""
    draw = random.Random(9)
    words = list({"".join(draw.choices("abÀ", k=draw.randint(6, 8))) for _ in range(1200)})
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaab", "straßen÷", "konzert", "konzerte", "konzerten", "konzertén"]
    counts = {w: draw.choice([1, 2, 2, 3, 25, 300]) for w in words} | {"konzert": 2, "konzerte": 20, "konzerten": 400}
    flat = [w.upper() if draw.random() < 0.1 and w.isascii() else w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(flat)
    texts = ["-".join(flat[i : i + 50]) for i in range(0, len(flat), 50)]
    texts += [None, "", " ", "123", "x" * 5000, "x" * 5000 + "y", "x" * 5000, texts[0], "Ωmega1konzert_konzerte"]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = spelling.spelling_variants(docs.repartition(4))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(texts)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert any(w[2] != w[1] and w[1] for w in want) and sum(w[4] for w in want) > 500


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "short words")], "doc_id long, text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0

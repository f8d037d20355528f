"""SimHash near copies against brute force over all pairs."""

import random

import numpy as np
import xxhash

from furlong.llm import simhash


def plain_fingerprint(text):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz     ")
    words = [w for w in (text or "").translate(fold).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(prints):
    """doc_id -> smallest doc_id reachable over pairs of at most three differing bits."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if least[j] < least[i] and (prints[i] ^ prints[j]).bit_count() <= 3:
                    least[i], changed = least[j], True
    return least


def made_up_texts():
    """Made up for the test: long texts, copies with one word changed, and odd rows."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(150, 700))) for _ in range(25)]
    for k in range(25):
        for _ in range(4):
            near = texts[k].split(" ")
            near[draw.randrange(len(near))] = "Other"
            texts.append("\n ".join(near).upper() if k % 2 else " ".join(near))
    return [*texts, None, "", " \t\x0b", "one", "One two", "one  two ", "Ä b c d", "x" * 5000, "a " * 300, " ".join(draw.choices(words, k=90_000))]


def test_near_copies(spark):
    texts = dict(enumerate(made_up_texts()))
    rows = [(i, text, "clash", 1) for i, text in texts.items()]
    rows += [(3, texts[3], "repeated row", 2), (None, texts[4], None, None), (None, "alone", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, node int").repartition(5)
    got = simhash.near_copies(docs, bucket_rows=8).collect()
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    least = components(prints)
    want = [(i, f"{prints[i]:016x}", least[i]) for i in texts] + [(3, f"{prints[3]:016x}", least[3])]
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == sorted(want)
    assert {r.component_id for r in got if r.doc_id is None} == {least[4], None}
    assert sum(i != c for i, c in least.items()) > 20


def test_every_close_pair_is_found_in_divided_buckets(spark):
    """Fingerprints that share most bits, so buckets overflow again and again."""
    draw = random.Random(2)
    base = draw.getrandbits(64)
    prints = sorted({base ^ sum(1 << bit for bit in draw.sample(range(20), draw.randint(0, 9))) for _ in range(300)})
    prints += [base ^ (1 << 63), base ^ (7 << 40), base ^ (15 << 50), draw.getrandbits(64)]
    nodes = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)], "print long, node long")
    buckets = simhash._buckets(nodes, 12).toPandas()
    assert buckets.groupby("key").size().max() <= 12
    found = set()
    for _, bucket in buckets.groupby("key"):
        for a, b in simhash.close_pairs(bucket["print"].to_numpy().view(np.uint64), bucket["key"].to_numpy()):
            found |= {frozenset((int(bucket.node.iloc[i]), int(bucket.node.iloc[j]))) for i, j in zip(a, b)}
    want = {frozenset((i, j)) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3}
    assert found == want


def test_close_pairs_over_many_sizes_of_bucket():
    draw = np.random.default_rng(4)
    keys = np.repeat(np.arange(40), draw.integers(1, 200, 40))
    prints = draw.integers(0, 2**12, len(keys)).astype(np.uint64) << np.uint64(30)
    mixed = draw.permutation(len(keys))
    keys, prints = keys[mixed], prints[mixed]
    found = [tuple(sorted(pair)) for a, b in simhash.close_pairs(prints, keys) for pair in zip(a.tolist(), b.tolist())]
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = np.argwhere(np.triu((apart <= 3) & (keys[:, None] == keys), 1))
    assert len(found) == len(set(found)) and sorted(found) == sorted(map(tuple, want.tolist()))


def test_no_documents(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0

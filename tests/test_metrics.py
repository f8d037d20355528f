"""Exact metrics against brute force, and the global running totals."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furlong.operators import metrics
from furlong.operators.ordering import global_row_number, running_totals


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def brute_ap(rows):
    p = sum(y for _, y in rows)
    if p == 0:
        return None
    out = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for t, y in rows if t >= s and y == 1)
        fp = sum(1 for t, y in rows if t >= s and y == 0)
        pos = sum(1 for t, y in rows if t == s and y == 1)
        out += pos / p * tp / (tp + fp)
    return out


def scored_df(spark, rows, race="r"):
    return spark.createDataFrame(
        [(race, i + 1, float(s), int(y)) for i, (s, y) in enumerate(rows)],
        "race_id string, horse_number int, score double, label int",
    )


def test_six_row_fixture(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]
    m = metrics.ranking_metrics(scored_df(spark, rows)).first()
    assert abs(m.auc - 13 / 18) < 1e-12
    assert abs(m.ap - 34 / 45) < 1e-12
    hits = metrics.topk_hits(scored_df(spark, rows), 3).first()
    assert (hits.hits, hits.total) == (2, 3)


def test_empty_and_single_class(spark):
    empty = spark.createDataFrame([], "race_id string, horse_number int, score double, label int")
    m = metrics.ranking_metrics(empty).first()
    assert (m.n_rows, m.positives, m.auc, m.ap) == (0, 0, None, None)
    h = metrics.topk_hits(empty, 3).first()
    assert (h.hits, h.total, h.recall) == (0, 0, None)
    neg = metrics.ranking_metrics(scored_df(spark, [(0.5, 0), (0.2, 0)])).first()
    assert neg.auc is None and neg.ap is None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.1, 0.2, 0.25, 0.5, 0.7, 0.9]), st.integers(0, 1)), min_size=2, max_size=40))
def test_metrics_match_brute_force(spark, rows):
    m = metrics.ranking_metrics(scored_df(spark, rows)).first()
    want_auc, want_ap = brute_auc(rows), brute_ap(rows)
    assert (m.auc is None) == (want_auc is None)
    if want_auc is not None:
        assert abs(m.auc - want_auc) < 1e-9
    if want_ap is not None:
        assert abs(m.ap - want_ap) < 1e-9


def test_grouped_metrics_spread_over_partitions(spark):
    rng = random.Random(7)
    rows = [(g, rng.random(), rng.randint(0, 1)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(
        [(g, f"{g}{i // 10}", i, s, y) for i, (g, s, y) in enumerate(rows)],
        "g string, race_id string, horse_number int, score double, label int",
    )
    got = {r.g: (r.auc, r.ap) for r in metrics.ranking_metrics(df, by=["g"], ).collect()}
    for g in ("a", "b"):
        mine = [(s, y) for gg, s, y in rows if gg == g]
        assert abs(got[g][0] - brute_auc(mine)) < 1e-9
        assert abs(got[g][1] - brute_ap(mine)) < 1e-9


def test_running_totals_equal_pandas_cumsum(spark):
    rng = random.Random(3)
    vals = [(k, i, rng.randint(0, 9)) for k in ("x", "y", None) for i in range(200)]
    df = spark.createDataFrame(vals, "k string, i int, v int").repartition(5)
    out = running_totals(df, ["k"], [F.col("i").asc()], {"c": F.col("v").cast("long")}, num_partitions=7)
    got = {(r.k, r.i): r.c for r in out.collect()}
    for k in ("x", "y", None):
        acc = 0
        for kk, i, v in vals:
            if kk == k:
                acc += v
                assert got[(k, i)] == acc


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("x")).repartition(4)
    out = global_row_number(df, [F.col("x").desc()]).collect()
    assert sorted((r.row_num, r.x) for r in out) == [(i + 1, 499 - i) for i in range(500)]


def test_undated_races_belong_to_no_year(spark):
    from furlong.plans.evaluation import _by_year

    rows = [("r1", 1, 1, 0.9, 2020), ("r1", 2, 0, 0.1, 2020), ("r2", 1, 1, 0.5, None)]
    out = _by_year(spark.createDataFrame(rows, "race_id string, horse_number int, label int, score double, year int")).collect()
    assert [(r.year, r.n_rows, r.positives, r.auc, r.hits, r.total) for r in out] == [(2020, 2, 1, 1.0, 1, 1)]

"""Group-wise splits: disjoint, complete, stable under repartitioning."""

from furlong.operators import splits


def races(spark, n, sizes=(18, 16, 16, 12, 10, 7)):
    rows = [(f"R{i:05d}", sizes[i % len(sizes)]) for i in range(n)]
    return spark.createDataFrame(rows, "race_id string, n_rows long")


def test_group_split_counts_and_stability(spark):
    table = spark.createDataFrame(
        [(f"R{r:03d}", h) for r in range(20) for h in range(1, 1 + (r % 5) + 3)], "race_id string, horse_number int"
    )
    a = {r.race_id: r.is_test for r in splits.group_split(table).collect()}
    b = {r.race_id: r.is_test for r in splits.group_split(table.repartition(7)).collect()}
    assert a == b and len(a) == 20 and sum(a.values()) == 4


def test_exact_fraction(spark):
    table = spark.createDataFrame([(f"R{r}", 1) for r in range(15)], "race_id string, horse_number int")
    assert sum(r.is_test for r in splits.group_split(table).collect()) == 3


def test_validation_holdout_at_least_one(spark):
    out = splits.validation_holdout(races(spark, 5)).collect()
    assert sum(r.is_validation for r in out) == 1
    out = splits.validation_holdout(races(spark, 16)).collect()
    assert sum(r.is_validation for r in out) == 1


def test_round_robin_kfold(spark):
    out = splits.group_kfold(races(spark, 23), 5).collect()
    order = sorted(out, key=lambda r: (-r.n_rows, r.race_id))
    assert [r.fold for r in order] == [i % 5 for i in range(23)]


def brute_greedy(groups, k):
    totals = [0] * k
    folds = {}
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        f = min(range(k), key=lambda i: (totals[i], i))
        folds[key] = f
        totals[f] += size
    return folds, totals


def test_balanced_kfold_equals_greedy(spark):
    for n, sizes in ((41, (18, 16, 16, 12, 10, 7)), (57, (5, 5, 3)), (9, (4,)), (200, (17, 16, 16, 16, 9, 1))):
        df = races(spark, n, sizes)
        got = {r.race_id: (r.fold, r.fold_rows) for r in splits.group_kfold_balanced(df, 5).collect()}
        want, totals = brute_greedy([(f"R{i:05d}", sizes[i % len(sizes)]) for i in range(n)], 5)
        assert {k: v[0] for k, v in got.items()} == want
        assert all(v[1] == totals[v[0]] for v in got.values())

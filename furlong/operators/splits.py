"""Leak-free group-wise splits: whole races go to train or test, to one fold.

Membership is decided by a seeded hash of the race id, never by row order or
partitioning, so it is reproducible on any cluster. Ordering races globally
(first ceil(0.2 n) by hash) uses the range-partitioned row number of
:mod:`furlong.operators.ordering`, never a single-task window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.operators.ordering import global_row_number


def seeded_hash(seed: int | str, key: Column | str) -> Column:
    """Integer value of the first 15 hex digits of MD5('<seed>:<key>') (60 bits)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def group_sizes(df: DataFrame, group: str = "race_id") -> DataFrame:
    """One row per group with its row count ``n_rows``."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"))


def _first_by_hash(groups: DataFrame, group: str, seed: int, how_many, flag: str) -> DataFrame:
    ranked = global_row_number(
        groups.withColumn("_h", seeded_hash(seed, group)), [F.col("_h").asc(), F.col(group).asc()]
    )
    # The row numbers are read back from the checkpointed ranking, so counting
    # them does not recompute the input.
    n = ranked.agg(F.max("row_num")).first()[0] or 0
    cut = how_many(n)
    return ranked.withColumn(flag, F.col("row_num") <= F.lit(cut)).drop("_h", "row_num")


def group_split(df: DataFrame, group: str = "race_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Per group: ``n_rows`` and ``is_test``. Groups ordered by the seeded hash, then
    key; the first ``ceil(test * n)`` are test. The fraction is applied exactly
    (0.2 * 15 is 3, not 3.0000000000000004)."""
    frac = Fraction(str(test))
    return _first_by_hash(group_sizes(df, group), group, seed, lambda n: math.ceil(frac * n), "is_test")


def validation_holdout(train_groups: DataFrame, group: str = "race_id", frac: float = 0.1, seed: int = 12) -> DataFrame:
    """Adds ``is_validation``: the first ``max(1, floor(frac * n))`` groups by seeded hash."""
    f = Fraction(str(frac))
    return _first_by_hash(train_groups, group, seed, lambda n: max(1, math.floor(f * n)), "is_validation")


def group_kfold(train_groups: DataFrame, k: int = 5, group: str = "race_id") -> DataFrame:
    """Round-robin folds: groups by ``n_rows`` descending, then key; position r gets
    fold ``(r - 1) mod k``. Fold row counts stay close; no group spans two folds."""
    ranked = global_row_number(train_groups, [F.col("n_rows").desc(), F.col(group).asc()])
    return ranked.withColumn("fold", ((F.col("row_num") - 1) % k).cast("int")).drop("row_num")


def _greedy_plan(size_counts: list[tuple[int, int]], k: int):
    """Greedy largest-first assignment to the lightest fold, per group size.

    All groups of one size are consecutive in the order, and the choice of fold
    depends only on the fold totals relative to their minimum, so within a size
    the sequence of chosen folds becomes periodic once a relative state repeats.
    Returns, per size, the prefix and the repeating cycle of fold numbers, and
    the final fold totals. Work is bounded by sizes and folds, not by groups.
    """
    totals = [0] * k
    plans: dict[int, tuple[list[int], list[int]]] = {}
    for size, count in size_counts:
        seen: dict[tuple[int, ...], int] = {}
        seq: list[int] = []
        cycle_start = None
        while len(seq) < count:
            low = min(totals)
            state = tuple(t - low for t in totals)
            if state in seen:
                cycle_start = seen[state]
                break
            seen[state] = len(seq)
            fold = min(range(k), key=lambda i: (totals[i], i))
            seq.append(fold)
            totals[fold] += size
        if cycle_start is None:
            plans[size] = (seq, [])
            continue
        prefix, cycle = seq[:cycle_start], seq[cycle_start:]
        full, rest = divmod(count - len(seq), len(cycle))
        for fold in cycle:
            totals[fold] += size * full
        for fold in cycle[:rest]:
            totals[fold] += size
        plans[size] = (prefix, cycle)
    return plans, totals


def group_kfold_balanced(train_groups: DataFrame, k: int = 5, group: str = "race_id") -> DataFrame:
    """Greedy folds: groups by ``n_rows`` descending, then key, each to the fold with
    the smallest total so far (lowest fold on ties). Adds ``fold`` and ``fold_rows``.

    The per-size schedule is computed from the (small) table of group-size counts;
    each group's position within its size comes from a distributed row number.
    """
    spark = train_groups.sparkSession
    counts = [
        (int(r["n_rows"]), int(r["c"]))
        for r in train_groups.groupBy("n_rows").agg(F.count(F.lit(1)).alias("c")).collect()
    ]
    counts.sort(key=lambda t: -t[0])
    plans, totals = _greedy_plan(counts, k)
    schema = T.StructType(
        [
            T.StructField("_size", T.LongType()),
            T.StructField("_prefix", T.ArrayType(T.IntegerType())),
            T.StructField("_cycle", T.ArrayType(T.IntegerType())),
        ]
    )
    plan_df = spark.createDataFrame([(s, p, c) for s, (p, c) in plans.items()], schema)
    ranked = global_row_number(train_groups, [F.col(group).asc()], by=["n_rows"])
    j = F.col("row_num") - 1
    fold = F.when(j < F.size("_prefix"), F.element_at("_prefix", (j + 1).cast("int"))).otherwise(
        F.element_at("_cycle", ((j - F.size("_prefix")) % F.size("_cycle") + 1).cast("int"))
    )
    fold_rows = F.element_at(F.array(*[F.lit(t).cast("long") for t in totals]), F.col("fold") + 1)
    # plan_df has one row per distinct group size, so broadcasting it is bounded.
    joined = ranked.join(F.broadcast(plan_df), ranked["n_rows"] == plan_df["_size"])
    return joined.select(group, "n_rows", fold.cast("int").alias("fold")).withColumn(
        "fold_rows", fold_rows
    )

"""Per-race ranking and popularity fill, including races large enough to be
ranked over range partitions, checked against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from furlong.operators import card, ranking

SCORED = T.StructType(
    [
        T.StructField("race_id", T.StringType()),
        T.StructField("horse_number", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def scored_rows(seed: int = 7) -> list[tuple]:
    """One big race, a NULL race, small races, tied and NULL scores."""
    rng = random.Random(seed)
    rows = []
    for n in range(1, 400):
        rows.append(("big", n, rng.choice([None, 0.1, 0.5, 0.5, rng.random()])))
    for n in range(1, 60):
        rows.append((None, n, rng.choice([None, 0.3, rng.random()])))
    for r in range(30):
        for n in range(1, rng.randint(1, 18) + 1):
            rows.append((f"r{r}", n, rng.choice([None, 0.2, 0.2, rng.random()])))
    rows.append(("r0", 1, 0.9))  # a repeated runner
    return rows


def expected_ranks(rows: list[tuple]) -> set[tuple]:
    """Rank per race by score descending (NULL last), then horse number."""
    races: dict = {}
    for row in rows:
        races.setdefault(row[0], []).append(row)
    out = set()
    for race, members in races.items():
        members.sort(key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]))
        for pos, (_, number, score) in enumerate(members, start=1):
            out.add((race, number, score, pos))
    return out


def ranked_rows(df) -> set[tuple]:
    return {(r["race_id"], r["horse_number"], r["score"], r["pred_rank"]) for r in df.collect()}


@pytest.mark.parametrize("window_rows", [50, 100_000])
def test_ranks_agree_with_python(spark, monkeypatch, window_rows):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", window_rows)
    rows = scored_rows()
    df = spark.createDataFrame(rows, SCORED)
    want = expected_ranks(rows)
    # Tied (score, horse number) pairs may take either of their two ranks.
    tied = {(r[0], r[1], r[2]) for r in rows if rows.count(r) > 1}

    def comparable(got):
        return {g for g in got if (g[0], g[1], g[2]) not in tied}

    assert comparable(ranked_rows(ranking.rank_in_race(df))) == comparable(want)
    assert ranking.rank_in_race(df).count() == len(rows)
    assert dict(ranking.rank_in_race(df).dtypes)["pred_rank"] == "int"


def test_fill_popularity_counts_lines_per_race_including_null_races(spark):
    rows = [("a", "1"), ("a", "**"), ("a", ""), (None, "x"), (None, "2"), ("b", None)]
    df = spark.createDataFrame(rows, "race_id string, popularity_raw string")
    got = sorted(
        ((r["race_id"] or "", r["popularity_raw"] or "", r["popularity"]) for r in card.fill_popularity(df).collect())
    )
    assert got == sorted([("a", "1", 1), ("a", "**", 4), ("a", "", 4), ("", "x", 3), ("", "2", 2), ("b", "", 2)])

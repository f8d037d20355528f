"""Form features: the anchor rule and the means, by hand."""

import datetime

from furlong.operators import history
from furlong.operators.joins import attach_by_key

T0 = datetime.datetime(2025, 1, 1)


def history_rows(spark, rows):
    return spark.createDataFrame(
        [("h1", i, name, fin, prize, T0) for i, (name, fin, prize) in enumerate(rows)],
        "horse_id string, row_pos int, race_name string, finish_raw string, prize_raw string, fetched_at timestamp_ntz",
    )


def test_prior_and_career_form_by_hand(spark):
    # Made-up page rows in page order: (race name, finish, prize).
    df = history_rows(
        spark, [("Open", "1", "900"), ("天河賞(G1)", "2", "500"), ("Open", "4", "1,000"), ("Open", "中", "-")]
    )
    prior = history.prior_form(df).collect()
    assert [(r.avg_prize, r.avg_finish, r.n_rows) for r in prior] == [(500.0, 2.0, 2)]
    career = history.career_form(df).collect()
    assert [(r.avg_prize, r.avg_finish, r.n_rows) for r in career] == [(600.0, 1.75, 4)]


def test_no_prior_form_without_rows_below_anchor(spark):
    absent = history_rows(spark, [("Open", "1", "900")])
    last = history_rows(spark, [("Open", "1", "900"), ("天河賞", "2", "500")])
    assert history.prior_form(absent).count() == 0
    assert history.prior_form(last).count() == 0
    runners = spark.createDataFrame([("r", 1, "h1"), ("r", 2, None)], "race_id string, horse_number int, horse_id string")
    joined = attach_by_key(runners, history.prior_form(last), "horse_id", ["avg_prize", "avg_finish"]).collect()
    assert len(joined) == 2 and all(r.avg_prize is None for r in joined)


def test_newest_snapshot_replaces_older(spark):
    old = [("h1", 0, "A", "1", "100", T0), ("h1", 1, "B", "2", "200", T0)]
    new_t = datetime.datetime(2025, 6, 1)
    new = [("h1", 0, "C", "3", "300", new_t), ("h1", 1, "A", "1", "100", new_t), ("h1", 2, "B", "2", "200", new_t)]
    df = spark.createDataFrame(
        old + new,
        "horse_id string, row_pos int, race_name string, finish_raw string, prize_raw string, fetched_at timestamp_ntz",
    )
    kept = history.latest_snapshot(df).collect()
    assert sorted(r.race_name for r in kept) == ["A", "B", "C"]
    assert {r.fetched_at for r in kept} == {new_t}

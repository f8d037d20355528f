"""Jobs that join stored pages, held rows and cards, against the rules they must keep."""

import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from furlong.plans import cards, comparisons, pages, training
from furlong.session import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_table_gains_races_from_pages(spark, scale):
    root = data_root(scale)
    table = pages.training_table_with_pages(spark, root)
    held = training.training_table(spark, root)
    assert table.columns == held.columns
    in_held = table.join(read_table(spark, root, "race_results").select("race_id").distinct(), "race_id", "left_semi")
    plain = ["race_id", "horse_number", "finish", "odds", "popularity", "weight", "weight_delta"]
    assert sorted(map(str, in_held.select(*plain).collect())) == sorted(map(str, held.select(*plain).collect()))
    assert table.count() > held.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_depth_keeps_every_card_line(spark, scale):
    root = data_root(scale)
    depth = pages.card_runner_history_depth(spark, root)
    assert depth.count() == cards.filter_card_rows(spark, root).count()
    form = {r.horse_id: (r.n_rows, r.as_of) for r in pages.refresh_career_form(spark, root).collect()}
    for row in depth.collect():
        assert (row.past_races, row.as_of) == form.get(row.horse_id, (0, None))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_card_skew_matches_plain_statistics(spark, scale):
    root = data_root(scale)
    got = {r.feature: r for r in comparisons.training_card_skew(spark, root).collect()}
    rows = training.training_table(spark, root).collect()
    assert len(got) == 6
    for name, row in got.items():
        values = [float(r[name]) for r in rows if r[name] is not None]
        assert row.train_rows == len(rows)
        assert row.train_missing == pytest.approx(1 - len(values) / len(rows))
        if values:
            assert row.train_mean == pytest.approx(statistics.fmean(values))
            assert row.train_std == pytest.approx(statistics.pstdev(values), abs=1e-9)


def test_held_result_changes_lists_differences_once(spark):
    root = data_root("sf0.01")
    changes = comparisons.held_result_changes(spark, root)
    assert changes.count() == changes.select("race_id", "horse_number", "field").distinct().count() > 0
    assert changes.filter(F.col("held_value").eqNullSafe(F.col("page_value"))).isEmpty()
    rebuilt = pages.rebuild_results_from_pages(spark, root)
    odds = changes.filter("field = 'odds_raw'").join(rebuilt, ["race_id", "horse_number"])
    assert odds.filter(~F.col("page_value").eqNullSafe(F.trim("odds_raw"))).isEmpty()

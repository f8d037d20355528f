"""Approximate jobs against their exact counterparts on the stored tables."""

from pyspark.sql import functions as F

from conftest import data_root
from furlong.plans import evaluation, results
from furlong.session import read_table


def test_approx_distinct_horses_within_two_percent(spark):
    for scale in ("sf0.001", "sf0.01", "odd"):
        root = data_root(scale)
        got = {r.year: (r.runners, r.horses) for r in results.approx_distinct_horses_by_year(spark, root).collect()}
        rows = read_table(spark, root, "race_results").filter(F.col("horse_id").isNotNull())
        exact = rows.groupBy(F.year("race_date").alias("year")).agg(
            F.countDistinct("horse_id").alias("h"), F.countDistinct("race_id", "horse_number").alias("r")
        ).collect()
        assert set(got) == {r.year for r in exact}
        for r in exact:
            runners, horses = got[r.year]
            assert runners == r.r
            assert abs(horses - r.h) <= (1 if r.h < 50 else 0.02 * r.h)


def test_approx_auc_within_bound(spark):
    for scale in ("sf0.001", "sf0.01", "odd"):
        root = data_root(scale)
        exact = evaluation.roc_auc(spark, root).first()
        approx = evaluation.approx_roc_auc(spark, root).first()
        assert (approx.n_rows, approx.positives) == (exact.n_rows, exact.positives)
        assert abs(approx.auc - exact.auc) <= 0.002 * exact.auc

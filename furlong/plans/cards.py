"""Jobs over upcoming race cards: naming, parsing, form, ranking and picks."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import card as card_ops
from furlong.operators import features
from furlong.operators import history as hist_ops
from furlong.operators import ranking
from furlong.operators.joins import attach_by_key
from furlong.operators.scores import evaluation_table as evaluation_rows
from furlong.operators.scores import production_scores
from furlong.session import read_table
from furlong.sources.snapshots import publish_parquet, store_path


def filter_card_rows(spark: SparkSession, root: str) -> DataFrame:
    """Card lines of 15 or 17 values, cut to 15 and named."""
    return card_ops.filter_card_rows(read_table(spark, root, "card_entries"))


def prepare_card(spark: SparkSession, root: str) -> DataFrame:
    """Card runners with lenient weight, odds and filled popularity."""
    return card_ops.prepare_card(read_table(spark, root, "card_entries"))


def _runners_with(spark: SparkSession, root: str, form_of) -> DataFrame:
    runners = card_ops.card_runners(read_table(spark, root, "card_entries")).select(
        "race_id", "horse_number", "horse_id"
    )
    # Only the card's horses need form: cut history before aggregating it.
    history = hist_ops.form_for_runners(read_table(spark, root, "horse_history"), runners)
    return attach_by_key(runners, form_of(history), "horse_id", features.FORM_COLUMNS)


def card_runners_with_form(spark: SparkSession, root: str) -> DataFrame:
    """Card runners with career form; horses without history keep NULLs."""
    return _runners_with(spark, root, hist_ops.career_form)


def card_runners_with_prior_form(
    spark: SparkSession, root: str, pattern: str = hist_ops.DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Card runners with leak-free prior form (races before the target race)."""
    return _runners_with(spark, root, lambda h: hist_ops.prior_form(h, pattern))


def career_form_top3(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three runners per upcoming race with the best career mean prize."""
    with_form = card_runners_with_form(spark, root)
    return ranking.top_k_per_race(with_form, k, score_col="avg_prize", rank_col="form_rank")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Card runners with career form laid out as the model's 24 inputs."""
    prepared = card_ops.prepare_card(read_table(spark, root, "card_entries"))
    history = hist_ops.form_for_runners(read_table(spark, root, "horse_history"), prepared)
    form = hist_ops.career_form(history)
    return features.align_features(attach_by_key(prepared, form, "horse_id", features.FORM_COLUMNS))


def rank_in_race(spark: SparkSession, root: str) -> DataFrame:
    """Production scores ranked per race without shared ranks."""
    prod = production_scores(read_table(spark, root, "runner_scores"))
    return ranking.rank_in_race(prod)


def top_k_per_race(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each race's k highest production scores."""
    prod = production_scores(read_table(spark, root, "runner_scores"))
    return ranking.top_k_per_race(prod, k)


def scored_card(spark: SparkSession, root: str) -> DataFrame:
    """Card runners with their production score (NULL when absent), ranked per race."""
    runners = card_ops.card_runners(read_table(spark, root, "card_entries"))
    prod = production_scores(read_table(spark, root, "runner_scores"))
    joined = runners.join(prod, ["race_id", "horse_number"], "left")
    return ranking.rank_in_race(joined)


def pick_top_k(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Flags the first max(1, k) ranked runners of each upcoming race."""
    ranked = ranking.add_picks(scored_card(spark, root), "top_k", k=k)
    return ranked.select("race_id", "horse_number", "score", "pred_rank", "pick")


def pick_threshold(spark: SparkSession, root: str, t: float | None = 0.5) -> DataFrame:
    """Flags upcoming runners whose production probability reaches ``t``."""
    ranked = ranking.add_picks(scored_card(spark, root), "threshold", threshold=t)
    return ranked.select("race_id", "horse_number", "score", "pred_rank", "pick")


def calibrated_card_chances(spark: SparkSession, root: str) -> DataFrame:
    """True chance of a top-three finish for every upcoming runner, from how often held runners with such scores made it.

    Class-weighted training makes scores too high; an isotonic fit on held races corrects them and keeps their order.
    """
    held = evaluation_rows(read_table(spark, root, "runner_scores"), read_table(spark, root, "race_results"))
    fitted = held.filter(F.col("score").isNotNull()).select(F.col("label").cast("double").alias("label"), "score")
    runners = card_ops.card_runners(read_table(spark, root, "card_entries")).select("race_id", "row_pos", "horse_number")
    scored = runners.join(production_scores(read_table(spark, root, "runner_scores")), ["race_id", "horse_number"], "left")
    if fitted.isEmpty():
        chance = scored.withColumn("chance", F.lit(None).cast("double"))
    else:
        model = IsotonicRegression(featuresCol="at", labelCol="label", predictionCol="fit").fit(fitted.withColumnRenamed("score", "at"))
        known = model.transform(scored.withColumn("at", F.coalesce("score", F.lit(0.0))))
        chance = known.withColumn("chance", F.when(F.col("score").isNotNull(), F.col("fit")))
    return chance.select("race_id", "row_pos", "horse_number", "score", "chance")


REPORT_COLUMNS = ["race_id", "pred_rank", "score", "horse_number", "horse_name", "pick", "odds_raw", "popularity"]


def card_report_from_scores(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Per-race prediction report from stored production scores, matched by the
    real horse number (never by position). The report is written sorted by race
    and rank, so each race's lines are together and in order."""
    ranked = ranking.add_picks(card_ops.fill_popularity(scored_card(spark, root)), "top_k", k=k)
    return write_report(ranked.select(*REPORT_COLUMNS), store_path(spark, "score_reports", root))


def write_report(report: DataFrame, base: str) -> DataFrame:
    """Write a new version of a report: ranges of (race, rank) keep each race
    together and in rank order, and split a very large one."""
    ordered = report.repartitionByRange("race_id", "pred_rank").sortWithinPartitions("race_id", "pred_rank")
    return publish_parquet(ordered, base)

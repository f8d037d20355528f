"""Jobs that compare sources, strategies and model inputs over held races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import parse
from furlong.operators import features, ranking
from furlong.operators.results import current_results
from furlong.operators.scores import production_scores
from furlong.plans.cards import align_features
from furlong.plans.pages import parsed_once
from furlong.plans.training import training_table
from furlong.session import read_table
from furlong.sources import pages as src

SCRATCHED = ("取", "除")
COMPARED_FIELDS = ["finish_raw", "odds_raw", "popularity", "weight_raw", "horse_id", "jockey_id"]


def pick_strategy_backtest(spark: SparkSession, root: str, k: int = 7, threshold: float = 0.5) -> DataFrame:
    """Per year, what picking the first ``k`` runners or those above ``threshold`` would have hit and returned."""
    runners = current_results(read_table(spark, root, "race_results"), ["finish_raw", "odds_raw", "race_date"])
    runners = runners.filter(~F.coalesce(F.col("finish_raw").isin(*SCRATCHED), F.lit(False)))
    scored = runners.join(production_scores(read_table(spark, root, "runner_scores")), ["race_id", "horse_number"])
    picks = F.array(
        F.struct(F.lit("top_k").alias("strategy"), ranking.pick_flag("top_k", k=k).alias("pick")),
        F.struct(F.lit("threshold").alias("strategy"), ranking.pick_flag("threshold", threshold=threshold).alias("pick")),
    )
    rows = ranking.rank_in_race(scored).select(
        "race_id",
        F.year("race_date").alias("year"),
        parse.parse_finish("finish_raw").alias("finish"),
        F.coalesce(parse.parse_odds("odds_raw"), F.lit(0.0)).alias("odds"),
        F.inline(picks),
    )
    placed = F.coalesce(F.col("finish") <= 3, F.lit(False))
    # Races are counted by grouping twice, so no task holds a year's race ids.
    per_race = rows.groupBy("year", "strategy", "race_id").agg(
        F.count_if("pick").alias("picks"),
        F.count_if(F.col("pick") & placed).alias("hits"),
        F.count_if(placed).alias("placed"),
        F.sum(F.when(F.col("pick") & (F.col("finish") == 1), F.col("odds")).otherwise(0.0)).alias("returned"),
    )
    total = per_race.groupBy("year", "strategy").agg(
        F.count("race_id").alias("races"), *[F.sum(c).alias(c) for c in ("picks", "hits", "placed", "returned")]
    )
    return total.select(
        "year", "strategy", "races", "picks", "hits",
        F.try_divide("hits", "picks").alias("precision"),
        F.try_divide("hits", "placed").alias("recall"),
        F.try_divide("returned", "picks").alias("win_return"),
    )


def input_profile(rows: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Row count, missing share, mean and population deviation of each column, one row per column."""
    def profile(name: str):
        value = F.col(name).cast("double")
        spread = F.when(F.min(value) == F.max(value), F.lit(0.0)).otherwise(F.stddev_pop(value))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.try_divide(F.count_if(value.isNull()), F.count(F.lit(1))).alias(f"{prefix}_missing"),
            F.avg(value).alias(f"{prefix}_mean"),
            spread.alias(f"{prefix}_std"),
        )

    return rows.agg(F.array(*[profile(c) for c in columns]).alias("profiles")).select(F.inline("profiles"))


def training_card_skew(spark: SparkSession, root: str) -> DataFrame:
    """How far each numeric model input of upcoming cards lies from the training table."""
    trained = input_profile(training_table(spark, root), features.NUMERIC_FEATURES, "train")
    card = input_profile(align_features(spark, root), features.NUMERIC_FEATURES, "card")
    return trained.join(card, "feature").select(
        "feature", "train_rows", "card_rows", "train_missing", "card_missing", "train_mean", "card_mean",
        "train_std", "card_std",
        F.try_divide(F.col("card_mean") - F.col("train_mean"), F.col("train_std")).alias("shift"),
    )


def held_result_changes(spark: SparkSession, root: str) -> DataFrame:
    """Values of held runners that differ on the latest stored page of their race.

    Pages of races not held are dropped before parsing; unreadable pages are
    not compared. A runner on one side only has NULL for every field on the other.
    """
    results = read_table(spark, root, "race_results")
    races = results.groupBy("race_id").agg(F.max("fetched_at").alias("held_at"))
    pages = read_table(spark, root, "race_pages").select("page_key", "fetched_at", "content")
    pages = pages.join(races.select(F.col("race_id").alias("page_key")), "page_key", "left_semi")
    parsed = parsed_once(src.latest_fetch(pages).select("page_key", "fetched_at", "content"), "result").filter("reason is null")

    def values(rows: DataFrame, race: str, name: str) -> DataFrame:
        texts = [parse.strip_space(F.col(c).cast("string")).alias(c) for c in COMPARED_FIELDS]
        return rows.select(F.col(race).alias("race_id"), "horse_number", F.struct(*texts).alias(name))

    compared = parsed.groupBy(F.col("page_key").alias("race_id")).agg(F.max("fetched_at").alias("page_at"))
    compared = compared.join(races, "race_id").select("race_id", (F.col("page_at") > F.col("held_at")).alias("page_newer"))
    held = values(current_results(results, COMPARED_FIELDS), "race_id", "held").join(compared, "race_id", "left_semi")
    both = held.join(values(parsed, "page_key", "page"), ["race_id", "horse_number"], "full")
    fields = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"held.{c}").alias("held_value"), F.col(f"page.{c}").alias("page_value"))
        for c in COMPARED_FIELDS
    ])
    changes = both.select("race_id", "horse_number", F.inline(fields))
    changes = changes.filter(~F.col("held_value").eqNullSafe(F.col("page_value")))
    return changes.join(compared, "race_id").select(
        "race_id", "horse_number", "field", "held_value", "page_value", "page_newer"
    )

"""Runner result rows: the current row per runner, finishers, labels and typing.

A runner is keyed by ``(race_id, horse_number)``: a horse id can repeat within a
race in extracted data, and may be missing when the row had no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import parse

RUNNER_KEY = ["race_id", "horse_number"]


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Written as an aggregation of ``max(struct(order_col, ...))`` rather than a
    window, so exact copies and stale fetches collapse in the map-side partial
    aggregate before the shuffle; a key with very many copies never moves
    them all to one task. Rows equal in key and ``order_col`` must be equal in
    every column, so the result does not depend on input order.
    """
    others = [c for c in df.columns if c not in key and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others]).alias("_latest")
    out = df.groupBy(*key).agg(F.max(packed).alias("_latest"))
    return out.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(
        *df.columns
    )


def current_results(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge re-fetched result rows into one current row per runner.

    Per ``(race_id, horse_number)`` the row with the latest ``fetched_at`` wins,
    so later corrections replace earlier values; exact repeats count once. Late
    rows are treated like any other: only ``fetched_at`` decides. With
    ``columns``, only those columns are carried (the scan then reads only them,
    since fields packed into the aggregate could not be pruned afterwards).
    """
    if columns is not None:
        results = results.select(*RUNNER_KEY, "fetched_at", *[c for c in columns if c not in RUNNER_KEY])
    return latest_per_key(results, RUNNER_KEY, "fetched_at")


def keep_finishers(runners: DataFrame, finish_col: str = "finish_raw") -> DataFrame:
    """Runners whose finish cell is ASCII digits only, with ``finish`` cast to int.

    Withdrawn (取, 除), stopped (中), disqualified (失), demoted (``3(降)``),
    blank and NULL entries are dropped.
    """
    return runners.filter(parse.digits_only(finish_col)).withColumn(
        "finish", F.col(finish_col).try_cast("int")
    )


def add_label(df: DataFrame, top_n: int = 3, finish_col: str = "finish") -> DataFrame:
    """``label`` is 1 when the finish is within the first ``top_n`` places, else 0."""
    return df.withColumn("label", (F.col(finish_col) <= F.lit(top_n)).cast("int"))


LABEL_COLUMNS = ["horse_id", "finish_raw", "odds_raw", "race_date"]


def labelled_finishers(results: DataFrame, top_n: int = 3, columns: list[str] | None = None) -> DataFrame:
    """Current finishers with ``finish`` and ``label`` (and the given result columns)."""
    return add_label(keep_finishers(current_results(results, columns or LABEL_COLUMNS)), top_n)


def typed_results(results: DataFrame) -> DataFrame:
    """Type every current runner row leniently; never fails on bad text."""
    weight, delta = parse.split_weight_lenient("weight_raw")
    needed = ["horse_id", "race_date", "finish_raw", "odds_raw", "popularity", "weight_raw", "prize_raw"]
    return current_results(results, needed).select(
        "race_id",
        "horse_number",
        "horse_id",
        "race_date",
        parse.parse_finish("finish_raw").alias("finish"),
        parse.parse_odds("odds_raw").alias("odds"),
        "popularity",
        weight.alias("weight"),
        delta.alias("weight_delta"),
        parse.parse_prize("prize_raw").alias("prize"),
    )


def training_row_problems(finishers: DataFrame) -> DataFrame:
    """Adds ``reason``: ``weight`` when body weight is not strictly ``digits(±digits)``,
    else ``odds`` when odds text is not a plain decimal, else NULL (valid)."""
    return finishers.withColumn(
        "reason",
        F.when(~parse.strict_weight_valid("weight_raw"), F.lit("weight")).when(
            ~parse.strict_odds_valid("odds_raw"), F.lit("odds")
        ),
    )


def invalid_training_rows(results: DataFrame) -> DataFrame:
    """Finishers whose weight or odds cannot be parsed strictly, with the reason."""
    checked = training_row_problems(keep_finishers(current_results(results, ["finish_raw", "weight_raw", "odds_raw"])))
    return checked.filter(F.col("reason").isNotNull()).select(
        "race_id", "horse_number", "weight_raw", "odds_raw", "reason"
    )


def distinct_runner_horses(results: DataFrame) -> DataFrame:
    """Each horse that ran in held races with its race count and first and last race date.

    Repeated rows and re-fetches count once: the distinct-race count is done by a
    two-level aggregation (distinct ``(horse_id, race_id)`` pairs first), which
    Spark plans with map-side partial aggregation.
    """
    pairs = (
        results.filter(F.col("horse_id").isNotNull())
        .groupBy("horse_id", "race_id")
        .agg(F.min("race_date").alias("first_d"), F.max("race_date").alias("last_d"))
    )
    return pairs.groupBy("horse_id").agg(
        F.count("*").alias("races"),
        F.min("first_d").alias("first_race"),
        F.max("last_d").alias("last_race"),
    )

"""Horse history pages: snapshots, typing and past-form features.

A history page lists a horse's past races newest first, so ``row_pos`` carries
meaning: rows with a larger ``row_pos`` are earlier races. One page snapshot is
``(horse_id, fetched_at)``; a newer snapshot replaces an older one wholesale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import parse
from furlong.operators.joins import attach_by_key

DEFAULT_TARGET_PATTERN = "天河賞"


def latest_snapshot(history: DataFrame, key: str = "horse_id", time_col: str = "fetched_at") -> DataFrame:
    """Rows of each horse's newest snapshot; older snapshots are dropped entirely.

    The newest time per horse is a map-side-combined aggregate; the rows are then
    kept with a left-semi join on ``(horse_id, fetched_at)``, which AQE can split
    when one horse is heavily skewed.
    """
    newest = history.groupBy(key).agg(F.max(time_col).alias(time_col))
    return history.join(newest, [key, time_col], "left_semi")


def typed_history(history: DataFrame) -> DataFrame:
    """Type each history row: race date, prize and finish with the project's defaults."""
    return history.select(
        "horse_id",
        "fetched_at",
        "row_pos",
        parse.parse_slash_date("date_raw").alias("race_date"),
        "race_name",
        parse.parse_prize("prize_raw").alias("prize"),
        parse.parse_past_finish("finish_raw").alias("finish_num"),
        parse.past_finished("finish_raw").alias("finished"),
    )


def newest_snapshot_anchor(
    history: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN, key: str = "horse_id", time_col: str = "fetched_at"
) -> DataFrame:
    """Per horse: its newest snapshot time and, in that snapshot, the smallest
    ``row_pos`` whose race name contains ``pattern`` (``anchor_pos``, NULL when none).

    Two map-side-combined aggregates (per snapshot, then per horse), so one scan
    finds both the newest page and its anchor, however many rows a horse has.
    """
    matches = F.coalesce(F.col("race_name").rlike(pattern), F.lit(False))
    per_snapshot = history.groupBy(key, time_col).agg(
        F.min(F.when(matches, F.col("row_pos"))).alias("anchor_pos")
    )
    newest = per_snapshot.groupBy(key).agg(F.max(F.struct(time_col, "anchor_pos")).alias("_s"))
    return newest.select(key, F.col(f"_s.{time_col}").alias(time_col), F.col("_s.anchor_pos").alias("anchor_pos"))


def rows_after_anchor(
    history: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN, key: str = "horse_id", time_col: str = "fetched_at"
) -> DataFrame:
    """Per horse, the rows of its newest snapshot strictly below its first row whose
    race name matches ``pattern`` (earlier races on a newest-first page).

    The anchor is the smallest ``row_pos`` whose ``race_name`` contains the regular
    expression; a NULL name never matches. Page order alone decides: dates are not
    compared. Horses without an anchor give no rows. Adds ``anchor_pos``.
    """
    anchors = newest_snapshot_anchor(history, pattern, key, time_col).filter(F.col("anchor_pos").isNotNull())
    return history.join(anchors, [key, time_col], "inner").filter(F.col("row_pos") > F.col("anchor_pos"))


def _form(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.avg(parse.parse_prize("prize_raw")).alias("avg_prize"),
        F.avg(parse.parse_past_finish("finish_raw").cast("double")).alias("avg_finish"),
        F.count("*").alias("n_rows"),
    )


def prior_form(history: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """Leak-free form: mean prize and mean finish over races before the target race.

    Uses each horse's newest snapshot and the rows below its first target-race
    row. Non-finishes count as position 0 and stay in the mean. Horses without
    an anchor, or with nothing below it, get no row.
    """
    return _form(rows_after_anchor(history, pattern), "horse_id")


def career_form(history: DataFrame) -> DataFrame:
    """Mean prize and mean finish over each horse's whole newest history page."""
    return _form(latest_snapshot(history), "horse_id")


def career_form_finishers_only(history: DataFrame) -> DataFrame:
    """Career form over runs with a numeric finish only (non-finishes ignored)."""
    rows = latest_snapshot(history).filter(parse.past_finished("finish_raw"))
    return rows.groupBy("horse_id").agg(
        F.avg(parse.parse_prize("prize_raw")).alias("avg_prize"),
        F.avg(parse.strip_space("finish_raw").try_cast("int").cast("double")).alias("avg_finish"),
        F.count("*").alias("n_rows"),
    )


def history_snapshot_rows(history: DataFrame) -> DataFrame:
    """The current history table: one row per ``(horse_id, row_pos)`` of the newest page."""
    return latest_snapshot(history).select(
        "horse_id", "row_pos", "date_raw", "race_name", "finish_raw", "prize_raw", "fetched_at"
    )


def form_for_runners(rows: DataFrame, runners: DataFrame, key: str = "horse_id") -> DataFrame:
    """Keep only rows (history or form) of horses that appear among ``runners``.

    A left-semi join, applied before parsing or aggregating history, so work
    scales with the horses that matter rather than the whole archive.
    """
    ids = runners.select(key).filter(F.col(key).isNotNull()).distinct()
    return rows.join(ids, key, "left_semi")


def form_as_of(runners: DataFrame, history: DataFrame) -> DataFrame:
    """Each runner (race_id, horse_number, horse_id, race_date) with its form over earlier days only.

    History is summed per horse and day, and running totals are taken over
    those days, so a horse's races and history rows are never paired. Undated
    rows and those of the race day or later do not count.
    """
    past = form_for_runners(typed_history(latest_snapshot(history)), runners).filter(F.col("race_date").isNotNull())
    past = past.select("horse_id", "race_date", "prize", "finish_num", F.lit(1).alias("n"))
    none = [F.lit(0.0).alias("prize"), F.lit(0).alias("finish_num"), F.lit(0).alias("n")]
    starts = runners.filter("horse_id is not null and race_date is not null").select("horse_id", "race_date", *none)
    days = past.unionByName(starts).groupBy("horse_id", "race_date").agg(
        *[F.sum(c).alias(c) for c in ("prize", "finish_num", "n")]
    )
    before = Window.partitionBy("horse_id").orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    day = F.when(F.col("horse_id").isNotNull() & F.col("race_date").isNotNull(), F.struct("horse_id", "race_date"))
    n = F.sum("n").over(before)
    form = days.select(
        day.alias("day"),
        F.try_divide(F.sum("prize").over(before), n).alias("avg_prize"),
        F.try_divide(F.sum("finish_num").over(before), n).alias("avg_finish"),
        n.alias("n_rows"),
    )
    joined = attach_by_key(runners.withColumn("day", day), form, "day", ["avg_prize", "avg_finish", "n_rows"])
    return joined.drop("day").withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("long")))

"""Jobs over held result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import results as ops
from furlong.session import read_table
from furlong.sources.buckets import merge_newer
from furlong.sources.snapshots import store_path


def upsert_result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The current results table: one row per runner, the latest fetch winning.

    Newer rows are merged into the table kept from earlier runs.
    """
    rows = ops.current_results(read_table(spark, root, "race_results"))
    return merge_newer(rows, store_path(spark, "current_results", root), ops.RUNNER_KEY, "fetched_at")


def keep_finishers(spark: SparkSession, root: str) -> DataFrame:
    """Current runners with a numeric finishing position, cast to ``finish``."""
    runners = ops.current_results(read_table(spark, root, "race_results"), ["horse_id", "finish_raw"])
    return ops.keep_finishers(runners).select("race_id", "horse_number", "horse_id", "finish")


def add_label(spark: SparkSession, root: str) -> DataFrame:
    """Finishers labelled 1 when in the top three, else 0."""
    return ops.labelled_finishers(read_table(spark, root, "race_results")).select(
        "race_id", "horse_number", "finish", "label"
    )


def invalid_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Finishers whose body weight or odds text fails strict parsing, with the reason."""
    return ops.invalid_training_rows(read_table(spark, root, "race_results"))


def typed_results(spark: SparkSession, root: str) -> DataFrame:
    """Every current runner row typed leniently."""
    return ops.typed_results(read_table(spark, root, "race_results"))


def distinct_runner_horses(spark: SparkSession, root: str) -> DataFrame:
    """Horses that ran in held races: race count, first and last race date."""
    return ops.distinct_runner_horses(read_table(spark, root, "race_results"))


def approx_distinct_horses_by_year(spark: SparkSession, root: str, lg_k: int = 16) -> DataFrame:
    """Per race year: exact distinct runners and approximate distinct horses.

    Horses are counted with a mergeable HyperLogLog sketch (``hll_sketch_agg``,
    2^16 buckets: relative standard error about 0.4 %, so 2 % is about five
    standard errors; small counts are held exactly in the sketch's sparse mode).
    Sketches are combined map-side, so each task ships one small sketch per
    year. Runners are counted exactly with a two-level aggregation.
    """
    rows = read_table(spark, root, "race_results").filter(F.col("horse_id").isNotNull())
    rows = rows.withColumn("year", F.year("race_date"))
    runners = (
        rows.groupBy("year", "race_id", "horse_number").agg(F.lit(1).alias("_one"))
        .groupBy("year").agg(F.count(F.lit(1)).alias("runners"))
    )
    horses = rows.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("horse_id", lg_k)).alias("horses")
    )
    return runners.join(horses, "year").select(
        F.col("year").cast("int"), F.col("runners").cast("long"), F.col("horses").cast("long")
    )


def jockey_form(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """Per jockey and race year: rides, wins and top-three finishes of current finishers.

    A plain grouped aggregate: partial sums are combined map-side, so a jockey
    who rides a large share of all races costs no more than any other.
    """
    rows = ops.labelled_finishers(
        read_table(spark, root, "race_results"), top_n, ["jockey_id", "finish_raw", "race_date"]
    ).filter(F.col("jockey_id").isNotNull())
    out = rows.groupBy("jockey_id", F.year("race_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum((F.col("finish") == 1).cast("long")).alias("wins"),
        F.sum(F.col("label").cast("long")).alias("top3"),
    )
    return out.withColumn("top3_rate", F.col("top3") / F.col("rides"))

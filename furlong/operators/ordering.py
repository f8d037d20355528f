"""Running totals and row numbers over a global order, without a single-task window.

An ``ORDER BY`` window with no partition moves every row into one task. Here
the rows are range-partitioned on (group, order) instead, so a large group is
spread over many tasks. Each range partition's totals per group are small
(at most groups + partitions rows); their exclusive prefix sums give every
partition an offset, and a window within (group, partition) finishes the job.
The range-partitioned rows are checkpointed to the shared checkpoint folder
first, so the partition number stamped on each row stays fixed even if
executors are lost and stages re-run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import checkpoint_dir

_PID = "_range_part"


def running_totals(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    sums: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sums`` (name -> column) within each ``by`` group,
    following ``order``. ``order`` must be unique within a group (aggregate ties
    first) so the running total is well defined."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without a number, adaptive execution sizes the ranges to the data.
    ranges = [num_partitions] if num_partitions else []
    base_cols = df.columns
    staged = df.select(*base_cols, *[c.alias(f"_v_{name}") for name, c in sums.items()])
    ranged = (
        staged.repartitionByRange(*ranges, *[F.col(b).asc_nulls_first() for b in by], *order)
        .withColumn(_PID, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*by, _PID).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(b).alias(f"_k_{b}") for b in by],
        F.col(_PID).alias("_k_pid"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    on = reduce(
        lambda a, b: a & b,
        [ranged[b].eqNullSafe(offsets[f"_k_{b}"]) for b in by] + [ranged[_PID] == offsets["_k_pid"]],
    )
    joined = ranged.join(offsets, on, "inner")
    within = Window.partitionBy(*by, _PID).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *base_cols,
        *[(F.sum(f"_v_{name}").over(within) + F.col(f"_o_{name}")).alias(name) for name in sums],
    )


def global_row_number(
    df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "row_num"
) -> DataFrame:
    """1-based row number over ``order`` (unique per group) within ``by`` groups."""
    return running_totals(df, by or [], order, {name: F.lit(1).cast("long")})

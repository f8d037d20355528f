"""An append-only log of micro-batch outputs, written from ``foreachBatch``.

Each micro-batch writes its rows to ``<base>/batch=<id>/attempt=<uuid>``; the
attempt is complete once Spark's commit wrote ``_SUCCESS``. A batch replayed
after a failure (Structured Streaming re-runs the last uncommitted batch on
restart) writes only if no complete attempt exists, so every batch counts
exactly once and nothing is ever deleted. Readers take one complete attempt per
batch and merge the log with an aggregation (latest value per key); the merged
table is kept, so old batches are not read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.sources.buckets import BucketTable, numbered_version
from furlong.sources.snapshots import _fs, exists


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    if not exists(spark, batch_dir):
        return None
    fs, p = _fs(spark, batch_dir)
    for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt=") and exists(spark, f"{batch_dir}/{name}/_SUCCESS"):
            return f"{batch_dir}/{name}"
    return None


def _batch_ids(spark: SparkSession, base: str) -> list[int]:
    if not exists(spark, base):
        return []
    fs, p = _fs(spark, base)
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, base: str, batch_id: int, by: list[str] | None = None) -> DataFrame:
    """Write one micro-batch's rows unless this batch is already in the log; returns the logged rows.

    ``by`` names columns of few values that get a folder each, so readers can skip the others.
    """
    spark = df.sparkSession
    path = _complete_attempt(spark, _batch_dir(base, batch_id))
    if path is None:
        path = f"{_batch_dir(base, batch_id)}/attempt={uuid.uuid4().hex}"
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.partitionBy(*(by or [])).mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_log(spark: SparkSession, base: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Logged rows (with ``batch_id``) of the batches later than ``after``, one complete attempt each."""
    found = [_complete_attempt(spark, _batch_dir(base, i)) for i in _batch_ids(spark, base) if i > after]
    paths = [path for path in found if path]
    full = T.StructType([f for f in schema.fields if f.name != "batch_id"]).add("batch_id", "long")
    if not paths:
        return spark.createDataFrame([], full)
    # The log's own folders are named like partitions too; only the columns of ``schema`` are kept.
    return spark.read.schema(full).option("basePath", base).parquet(*paths).select(*full.fieldNames())


def merged_log(
    spark: SparkSession, base: str, schema: T.StructType, key: list[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The table that the log under ``base`` adds up to.

    The table is kept beside the log, in buckets by ``key`` and with the number of
    the last batch in it, so each run merges only the batches logged since into
    the buckets that they touch, and a run without new ones writes nothing.
    ``merge`` works key by key and must give the same rows whether it sees all
    batches at once or its own earlier result with the later ones.
    """
    table, ids = BucketTable(spark, base.rstrip("/") + "-merged", key), _batch_ids(spark, base)
    done = int(table.last.removeprefix("v=").split("-")[0]) if table.last else -1
    rows = read_log(spark, base, schema, after=done)
    if ids and ids[-1] > done:
        last = F.lit(ids[-1]).cast("long")
        table = table.merge(rows, lambda held, new: merge(held.unionByName(new)).withColumn("batch_id", last), numbered_version(ids[-1]))
    return table.read(rows).drop("batch_id")

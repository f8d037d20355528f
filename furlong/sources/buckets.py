"""Tables kept in buckets of whole keys, so a merge rewrites only the buckets it touches.

Each write is a folder ``<base>/buckets=<count>/v=...`` with one subfolder for every bucket
that it replaces, visible once Spark's commit has written ``_SUCCESS``. The table is the
newest complete copy of every bucket. When it has outgrown its buckets it is written anew
with more of them; nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.sources.snapshots import complete_versions, folders, new_version

#: Rows that a bucket is meant to hold; four times as many on average call for more buckets.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16
_BUCKET = "_bucket"


class BucketTable:
    """The table under ``base``, dealt to buckets by the columns ``key``."""

    def __init__(self, spark: SparkSession, base: str, key: list[str]):
        self.spark, self.base, self.key = spark, base.rstrip("/"), key
        self.count, self.paths, self.last = 0, {}, None
        for name in sorted(folders(spark, self.base), key=lambda n: -int(n.removeprefix("buckets="))):
            for version in complete_versions(spark, f"{self.base}/{name}"):
                self.count, self.last = int(name.removeprefix("buckets=")), version.rsplit("/", 1)[1]
                for part in folders(spark, version):
                    self.paths[int(part.removeprefix(f"{_BUCKET}="))] = f"{version}/{part}"
            if self.count:
                break

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.count)).cast("int")

    def read(self, like: DataFrame, buckets: list[int] | None = None) -> DataFrame:
        """The rows of all buckets, or of some; ``like`` gives the columns of an empty table."""
        paths = [path for bucket, path in self.paths.items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], like.schema)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: str | None = None) -> BucketTable:
        """Replace the buckets that ``rows`` fall in by ``combine(their held rows, rows)``; returns the new table."""
        fits = LEAST_BUCKETS
        total = rows.count() + (self.read(rows).count() if self.paths else 0)
        while fits * BUCKET_ROWS < total:
            fits *= 2
        if not self.count or fits > 4 * self.count:
            held, self.count = self.read(rows), fits
        else:
            touched = [r[_BUCKET] for r in rows.select(self.bucket().alias(_BUCKET)).distinct().collect()]
            held = self.read(rows, touched)
        path = f"{self.base}/buckets={self.count}/{version or new_version('').lstrip('/')}"
        merged = combine(held, rows).withColumn(_BUCKET, self.bucket())
        merged.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).mode("errorifexists").parquet(path)
        return BucketTable(self.spark, self.base, self.key)


def numbered_version(number: int) -> str:
    """A version folder that sorts by ``number``."""
    return f"v={number:015d}-{uuid.uuid4().hex[:8]}"


def merge_newer(df: DataFrame, base: str, key: list[str], time_col: str) -> DataFrame:
    """Merge ``df`` into the current table under ``base`` and return that table.

    ``df`` holds the newest rows of each ``key``. They replace all rows of a key
    that is not held yet or held from an earlier ``time_col``. When nothing is
    newer, nothing is written, else only the buckets of newer keys.
    """
    table = BucketTable(df.sparkSession, base, key)

    def same(names: list[str]) -> Column:
        return reduce(and_, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in names])

    def keys_of(rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"other_{c}") for c in [*key, time_col]]).distinct()

    as_new = F.coalesce(F.col(time_col) <= F.col(f"other_{time_col}"), F.col(time_col).isNull())
    newer = df.join(keys_of(table.read(df)), same(key) & as_new, "left_anti").checkpoint(eager=True) if table.paths else df
    if table.count and newer.isEmpty():
        return table.read(df)

    def replace(held: DataFrame, rows: DataFrame) -> DataFrame:
        return held.join(keys_of(rows), same(key), "left_anti").unionByName(rows, allowMissingColumns=True)

    return table.merge(newer, replace).read(df)

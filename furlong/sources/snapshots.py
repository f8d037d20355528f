"""Sinks: versioned table folders that are published whole and read back with their types.

Each write goes to a new folder ``<base>/v=<run id>`` and is visible to readers
only once Spark's commit has written ``_SUCCESS`` there, so a table is replaced
atomically and a reader never sees a half-written version. Older versions are
left in place (nothing is deleted by these jobs); the newest complete version
is the current one.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from furlong.session import work_dir


def store_path(spark: SparkSession, kind: str, source: str) -> str:
    """Base folder under the shared work area for a table derived from ``source``."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, kind, tag)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def new_version(base: str) -> str:
    """A fresh version folder; names sort by creation time."""
    return f"{base.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> str | None:
    """The newest complete version folder under ``base`` (one holding ``marker``), or None."""
    if not exists(spark, base):
        return None
    fs, p = _fs(spark, base)
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()), reverse=True
    )
    for name in names:
        if name.startswith("v=") and exists(spark, f"{base.rstrip('/')}/{name}/{marker}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def publish_parquet(df: DataFrame, base: str) -> DataFrame:
    """Write a new Parquet version of a table and return it read back."""
    path = new_version(base)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_csv(df: DataFrame, base: str, schema: T.StructType) -> DataFrame:
    """Write a new CSV version with a header (columns in ``schema`` order) and read
    it back with that schema, so the round trip keeps rows and types."""
    path = new_version(base)
    df.select(*schema.fieldNames()).write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.schema(schema).option("header", True).csv(path)


def read_current(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current Parquet version of a table, or None when there is none."""
    path = current_version(spark, base)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def folders(spark: SparkSession, base: str) -> list[str]:
    """Names of the folders in ``base``, in order; none where it does not exist."""
    if not exists(spark, base):
        return []
    fs, p = _fs(spark, base)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Every complete version folder under ``base``, oldest first."""
    return [
        f"{base.rstrip('/')}/{n}" for n in folders(spark, base)
        if n.startswith("v=") and exists(spark, f"{base.rstrip('/')}/{n}/_SUCCESS")
    ]


def read_parts(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """An append-only table: the union of all complete parts under ``base``."""
    paths = complete_versions(spark, base)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)

"""Equi-joins used across the workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_by_key(
    left: DataFrame, right: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Left join ``columns`` of ``right`` onto ``left`` by ``key``; unmatched rows keep NULLs.

    Rows whose key is NULL can never match, yet a shuffle join would hash them
    all into one partition; they bypass the join and are unioned back, so many
    link-less rows do not create a straggler task. ``right`` must be unique on
    ``key``, so every left row appears exactly once.
    """
    fields = {f.name: f.dataType for f in right.schema.fields}
    keyed = left.filter(F.col(key).isNotNull()).join(
        right.select(key, *columns), key, "left"
    )
    unkeyed = left.filter(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(fields[c]).alias(c) for c in columns]
    )
    return keyed.select(*left.columns, *columns).unionByName(unkeyed)

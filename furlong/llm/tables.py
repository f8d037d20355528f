"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.session import work_dir
from furlong.sources.snapshots import publish_parquet

#: Rows of a few numbers up to which a table is sent to every executor.
BROADCAST_ROWS = 1_000_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back."""
    return publish_parquet(df, work_dir(df.sparkSession, "corpus", name))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df

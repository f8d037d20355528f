"""Session-level helpers: reading the source tables, the shared checkpoint
folder, and shipping this package to executors for the Python page parsers."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()
_LOCK = threading.Lock()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` as the cluster names it (or a directory already
    set on the SparkContext). A local session without either uses a folder under
    its SQL warehouse; on a cluster that could be one machine's disk, so there
    the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_furlong_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables a job writes itself."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "furlong", *parts])


def task_slots(spark: SparkSession) -> int:
    """How many tasks can run at once."""
    sc = spark.sparkContext
    if sc.getConf().get("spark.default.parallelism") is None:
        return sc.defaultParallelism  # the number of cores
    if sc.master.startswith("local["):
        return executor_cores(spark)
    executors = len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1  # the driver is listed, too
    return max(1, executors * executor_cores(spark))


def executor_cores(spark: SparkSession) -> int:
    """How many tasks one executor can run at once."""
    sc = spark.sparkContext
    if sc.master.startswith("local["):
        threads = sc.master[6:-1].split(",")[0]
        return (os.cpu_count() or 1) if threads == "*" else int(threads)
    whole_machine = sc.master.split(",")[1] if sc.master.startswith("local-cluster[") else "1"
    return int(sc.getConf().get("spark.executor.cores", whole_machine))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    The page parsers run in ``mapInArrow`` tasks, which import ``furlong`` on
    the executors; the caller owns the session and may have started it from
    any directory, so the package is zipped and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        fd, path = tempfile.mkstemp(prefix="furlong-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, arc)
        sc.addPyFile(path)
        _SHIPPED.add(key)

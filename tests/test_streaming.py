"""Streaming jobs end in the same table as their batch counterparts, whatever the
order and batching of their input, and a restart changes nothing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from furlong.plans import cards, results
from furlong.plans import pages as page_jobs
from furlong.session import read_table
from furlong.streaming import jobs as streams


def rows(df, digits=None):
    """Sorted rows; NULLs first, floats rounded to ``digits``."""
    def value(x):
        return round(x, digits) if digits and isinstance(x, float) else x

    return sorted((tuple(value(x) for x in r) for r in df.collect()), key=lambda r: [(x is not None, x) for x in r])


@pytest.fixture
def landing(spark, tmp_path):
    """A folder whose tables grow by files: returns it and a function that lands part ``i`` of 3."""
    source = data_root("odd")
    tables = ["race_results", "horse_history", "race_pages", "card_entries", "runner_scores"]
    for name in tables:
        parts = read_table(spark, source, name).randomSplit([1.0, 1.0, 1.0], seed=5)
        for i, part in enumerate(parts):
            part.coalesce(1).write.parquet(str(tmp_path / f"part{i}" / name))

    def land(i):
        for name in tables:
            folder = tmp_path / "in" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            for file in (tmp_path / f"part{i}" / name).glob("*.parquet"):
                shutil.copy(file, folder / f"{i}-{file.name}")

    return str(tmp_path / "in"), land


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (streams.stream_upsert_results, lambda s, r: results.upsert_result_corrections(s, r).select(*streams.UPSERT_COLUMNS)),
        (streams.stream_card_picks, cards.pick_top_k),
    ],
)
def test_growing_input_ends_in_the_batch_result(spark, landing, stream, batch):
    root, land = landing
    for i in (2, 0, 1):
        land(i)
        stream(spark, root)
    got = rows(stream(spark, root), 6)
    assert got and got == rows(batch(spark, data_root("odd")), 6)


def test_stream_ingest_equals_batch_and_restart(spark):
    root = data_root("odd")
    first = rows(streams.stream_ingest_result_pages(spark, root))
    batch = rows(page_jobs.ingest_result_pages(spark, root))
    assert first == batch
    assert rows(streams.stream_ingest_result_pages(spark, root)) == first


def test_newer_pages_replace_held_rows(spark, tmp_path):
    from furlong.sources.buckets import merge_newer

    def table(*values):
        return spark.createDataFrame(values, "horse_id string, row_pos int, fetched_at int")

    base = str(tmp_path / "table")
    merge_newer(table(("a", 1, 1), ("a", 2, 1), ("b", 1, 5)), base, ["horse_id"], "fetched_at")
    newest = table(("a", 1, 2), ("b", 1, 4), (None, 1, 1))
    want = [(None, 1, 1), ("a", 1, 2), ("b", 1, 5)]
    assert rows(merge_newer(newest, base, ["horse_id"], "fetched_at")) == want
    files = set(tmp_path.rglob("*.parquet"))
    assert rows(merge_newer(newest, base, ["horse_id"], "fetched_at")) == want
    assert set(tmp_path.rglob("*.parquet")) == files


def test_few_new_rows_rewrite_few_buckets(spark, tmp_path, monkeypatch):
    from furlong.sources import buckets

    base = str(tmp_path / "table")
    many = spark.range(4000).selectExpr("cast(id as string) as horse_id", "1 as fetched_at", "id as value")
    buckets.merge_newer(many, base, ["horse_id"], "fetched_at")
    few = spark.createDataFrame([("7", 2, -1), ("new", 1, -2), ("8", 0, -3)], "horse_id string, fetched_at int, value long")
    merged = buckets.merge_newer(few, base, ["horse_id"], "fetched_at")
    want = {r.horse_id: r.value for r in many.collect()} | {"7": -1, "new": -2}
    assert {r.horse_id: r.value for r in merged.collect()} == want and merged.count() == len(want)
    newest = sorted((tmp_path / "table").glob("buckets=*/v=*"))[-1]
    written = spark.read.parquet(str(newest)).count()
    assert 2 <= written < 4001 / buckets.LEAST_BUCKETS * 4
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 10)
    grown = buckets.merge_newer(few.withColumn("fetched_at", F.lit(9)), base, ["horse_id"], "fetched_at")
    assert {r.horse_id: r.value for r in grown.collect()} == want | {"8": -3}
    assert len(os.listdir(base)) == 2

"""Page jobs on the stored tables, checked against plain Python and against
the held rows they should reproduce."""

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_root
from furlong.plans import cards
from furlong.plans import pages as page_jobs
from furlong.session import read_table
from furlong.sources import pages as src


def test_decode_pages_matches_python_decoding(spark):
    root = data_root("odd")
    got = {(r.kind, r.page_key, r.fetched_at): (r.charset, r.html) for r in page_jobs.decode_pages(spark, root).collect()}
    for kind, table in (("result", "race_pages"), ("history", "horse_pages")):
        for row in pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist():
            charset, html = got[(kind, row["page_key"], row["fetched_at"])]
            if kind == "history":
                assert charset == "EUC-JP"
            codec = "euc_jp" if charset == "EUC-JP" else "utf-8"
            assert html == row["content"].decode(codec, errors="replace")


def test_rebuild_agrees_with_held_rows(spark):
    root = data_root("sf0.01")
    rebuilt = page_jobs.rebuild_results_from_pages(spark, root)
    held = read_table(spark, root, "race_results").select("race_id", "horse_number", "horse_id", "race_date").distinct()
    both = rebuilt.join(held, ["race_id", "horse_number"])
    assert both.count() > 0
    same = both.filter(
        rebuilt["horse_id"].eqNullSafe(held["horse_id"]) & (rebuilt["race_date"] == held["race_date"])
    ).count()
    assert same / both.count() > 0.9


def test_rejected_pages_give_no_rows(spark):
    root = data_root("odd")
    rejected = page_jobs.rejected_pages_report(spark, root).filter(F.col("kind") == "result")
    latest = page_jobs.latest_page_per_key(spark, root).filter(F.col("kind") == "result")
    latest_rejected = {r.page_key for r in rejected.join(latest, ["kind", "page_key", "fetched_at"], "left_semi").collect()}
    rebuilt = {r.race_id for r in page_jobs.rebuild_results_from_pages(spark, root).select("race_id").distinct().collect()}
    assert latest_rejected and not (latest_rejected & rebuilt)
    assert set(rejected.select("reason").distinct().toPandas()["reason"]) <= {"no_table", "no_rows", "no_intro", "no_date"}


def test_union_card_sources_keeps_every_row(spark):
    root = data_root("odd")
    union = page_jobs.union_card_sources(spark, root)
    assert union.filter(F.col("source") == "page").count() == page_jobs.ingest_card_pages(spark, root).count()
    assert union.filter(F.col("source") == "entry").count() == cards.filter_card_rows(spark, root).count()


def test_refresh_career_form_takes_newest_snapshot(spark):
    root = data_root("odd")
    form = page_jobs.refresh_career_form(spark, root)
    assert form.count() == form.select("horse_id").distinct().count()
    history_newest = read_table(spark, root, "horse_history").groupBy("horse_id").agg(F.max("fetched_at").alias("h"))
    joined = form.join(history_newest, "horse_id")
    assert joined.filter(F.col("as_of") < F.col("h")).count() == 0
    assert joined.filter((F.col("source") == "history") & (F.col("as_of") != F.col("h"))).count() == 0


def test_ingest_appends_new_races_once(spark, tmp_path):
    root = data_root("odd")
    base = str(tmp_path / "ingested")
    rows, _ = page_jobs.new_result_rows(read_table(spark, root, "race_pages"), read_table(spark, root, "race_results"))
    first = page_jobs.append_new_races(spark, base, rows)
    again = page_jobs.append_new_races(spark, base, rows)
    assert first.count() == rows.count() == again.count()
    held = read_table(spark, root, "race_results").select("race_id").distinct()
    assert first.join(held, "race_id", "left_semi").count() == 0


def test_no_page_is_parsed_twice(spark, monkeypatch):
    root = data_root("odd")
    first = sorted(page_jobs.card_runner_history_depth(spark, root).collect())
    page_jobs.ingest_result_pages(spark, root).collect()

    def unexpected(batches):
        raise AssertionError("a page was parsed again")
        yield

    monkeypatch.setitem(page_jobs.PARSERS, "history", (lambda p: p.mapInArrow(unexpected, src.HISTORY_ROW_SCHEMA), src.HISTORY_ROW_SCHEMA))
    monkeypatch.setitem(page_jobs.PARSERS, "result", (lambda p: p.mapInArrow(unexpected, src.RESULT_ROW_SCHEMA), src.RESULT_ROW_SCHEMA))
    assert sorted(page_jobs.card_runner_history_depth(spark, root).collect()) == first
    for job in (page_jobs.refresh_career_form, page_jobs.ingest_history_pages, page_jobs.ingest_result_pages):
        job(spark, root).collect()


def test_a_readable_fetch_beats_a_larger_unreadable_one(spark):
    """Two fetches at one time, made up for the test; the larger has no table."""
    cells = "".join(f"<td>{v}</td>" for v in ("2024/01/05", "Cup", "3", "12.0"))
    head = "".join(f"<th>{v}</th>" for v in ("日付", "レース名", "着順", "賞金"))
    page = f'<table class="db_h_race_results"><tr>{head}</tr><tr>{cells}</tr></table>'.encode("euc_jp")
    pages = spark.createDataFrame(
        [("h1", datetime.datetime(2024, 2, 1), page), ("h1", datetime.datetime(2024, 2, 1), b"<p>maintenance</p>" * 50)],
        "page_key string, fetched_at timestamp_ntz, content binary",
    )
    rows, rejected = page_jobs.history_rows_from_pages(pages, latest_only=False)
    assert [(r.horse_id, r.finish_raw) for r in rows.collect()] == [("h1", "3")] and rejected.count() == 1

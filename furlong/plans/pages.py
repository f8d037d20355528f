"""Jobs over stored pages: decoding, choosing one fetch per key, ingesting
result, history and card pages, and reporting pages that cannot be read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.functions.parse import parse_finish, parse_past_finish, parse_prize, parse_slash_date
from furlong.operators import features
from furlong.operators import history as hist_ops
from furlong.operators.card import CARD_FIELDS, filter_card_rows
from furlong.operators.joins import attach_by_key
from furlong.operators.results import current_results
from furlong.plans.training import save_training
from furlong.sources import pages as src
from furlong.sources.buckets import merge_newer
from furlong.sources.snapshots import complete_versions, publish_parquet, read_parts, store_path
from furlong.session import checkpoint_dir, read_table, work_dir

INGEST_COLUMNS = [
    "race_id", "horse_number", "horse_id", "jockey_id", "race_date",
    "finish_raw", "odds_raw", "popularity", "weight_raw",
]


def decode_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored result and history page fetch decoded to text."""
    return src.decode_pages(read_table(spark, root, "race_pages"), read_table(spark, root, "horse_pages"))


def _card_pages_as_fetches(spark: SparkSession, root: str) -> DataFrame:
    cards = read_table(spark, root, "card_pages")
    return cards.select(
        F.col("race_id").alias("page_key"), F.col("captured_at").alias("fetched_at"), "html"
    )


def latest_page_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One fetch per (kind, key): the latest (larger page on ties), with the fetch count."""
    parts = []
    for kind, table in (("result", "race_pages"), ("history", "horse_pages")):
        pages = read_table(spark, root, table).select("page_key", "fetched_at", F.octet_length("content").alias("size"))
        parts.append(src.latest_fetch(pages, size=F.col("size")).select(F.lit(kind).alias("kind"), "page_key", "fetched_at",
                                                    "n_fetches", "content_bytes"))
    cards = _card_pages_as_fetches(spark, root)
    cards = cards.select("page_key", "fetched_at", F.octet_length(F.encode("html", "UTF-8")).alias("size"))
    parts.append(
        src.latest_fetch(cards, size=F.col("size")).select(
            F.lit("card").alias("kind"), "page_key", "fetched_at", "n_fetches", "content_bytes"
        )
    )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rejected_pages_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page fetch that cannot be read, with the reason (each fetch judged alone)."""
    results = src.parse_result_pages(read_table(spark, root, "race_pages"))
    histories = src.parse_history_pages(read_table(spark, root, "horse_pages"))
    cards = src.parse_card_pages(read_table(spark, root, "card_pages"))
    def rejected(df, kind, key, ts):
        return df.filter(F.col("reason").isNotNull()).select(
            F.lit(kind).alias("kind"), F.col(key).alias("page_key"), F.col(ts).alias("fetched_at"), "reason"
        )
    return (
        rejected(results, "result", "page_key", "fetched_at")
        .unionByName(rejected(histories, "history", "page_key", "fetched_at"))
        .unionByName(rejected(cards, "card", "race_id", "captured_at"))
    )


def _latest_result_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = read_table(spark, root, "race_pages").select("page_key", "fetched_at", "content")
    return src.latest_fetch(pages).select("page_key", "fetched_at", "content")


def _runner_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).withColumnRenamed("page_key", "race_id")


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("page_key", "fetched_at", "reason")


def parsed_once(pages: DataFrame, kind: str) -> DataFrame:
    """What each fetch (page_key, fetched_at, content) holds: its rows, or the reason why it can't be read.

    Outcomes are kept by the digest of the page's bytes, for all jobs and folders, so no page is
    parsed twice. Adds ``digest`` and ``content_bytes``.
    """
    spark, base = pages.sparkSession, work_dir(pages.sparkSession, "parsed_pages", kind)
    parse, schema = PARSERS[kind]
    schema = StructType([f for f in schema.fields if f.name != "fetched_at"])
    digest = F.sha2("content", 256)
    known = read_parts(spark, base, schema).select(F.col("page_key").alias("digest")).distinct()
    fresh = pages.select(digest.alias("digest"), "fetched_at", "content")
    first = not complete_versions(spark, base)
    fresh = fresh if first else fresh.join(known, "digest", "left_anti")
    if first or not fresh.isEmpty():
        publish_parquet(parse(fresh.withColumnRenamed("digest", "page_key")).select(*schema.fieldNames()), base)
    # Equal pages, in one run or in two at once, give equal rows; they count once.
    outcomes = read_parts(spark, base, schema).withColumnRenamed("page_key", "digest").distinct()
    fetches = pages.select("page_key", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), digest.alias("digest"),
                           F.octet_length("content").alias("content_bytes"))
    return fetches.join(outcomes, "digest")


PARSERS = {"result": (src.parse_result_pages, src.RESULT_ROW_SCHEMA), "history": (src.parse_history_pages, src.HISTORY_ROW_SCHEMA)}


def new_result_rows(pages: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejections) for the latest fetch of each page key not held yet.

    Held keys are removed with a left-anti join before any page is parsed.
    """
    held_ids = held.select(F.col("race_id").alias("page_key")).filter(F.col("page_key").isNotNull()).distinct()
    fresh = pages.select("page_key", "fetched_at", "content").join(held_ids, "page_key", "left_anti")
    parsed = parsed_once(src.latest_fetch(fresh).select("page_key", "fetched_at", "content"), "result")
    return _runner_rows(parsed).select(*INGEST_COLUMNS), _quarantine(parsed)


def ingest_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed runner rows of stored result pages for races not yet held.

    The new rows are appended to an ingested-results table (races already in it
    are not added twice, so a rerun after a stop is harmless) and unreadable
    pages are written to a quarantine table; the new rows are returned.
    """
    held = read_table(spark, root, "race_results")
    base = store_path(spark, "ingested_results", root)
    rows, rejected = new_result_rows(read_table(spark, root, "race_pages"), held)
    append_new_races(spark, base + "/rows", rows)
    publish_parquet(rejected, base + "/quarantine")
    return rows


def append_new_races(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Append races not already in the append-only table at ``base`` (held rows win).

    Only the new races are written, as one more part; the table is the union of
    its complete parts, so an ingest costs the new rows, not a rewrite of the
    table, and a rerun after a stop adds nothing twice.
    """
    held = read_parts(spark, base, rows.schema).select("race_id").distinct()
    fresh = rows.join(held, "race_id", "left_anti")
    if not fresh.isEmpty():
        publish_parquet(fresh, base)
    return read_parts(spark, base, rows.schema)


def rebuild_results_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Runner rows re-extracted from every stored result page (latest fetch per key),
    published as a new version of the rebuilt table; rejections are quarantined."""
    base = store_path(spark, "rebuilt_results", root)
    parsed = parsed_once(_latest_result_pages(spark, root), "result")
    rows = _runner_rows(parsed).select(
        "race_id", "horse_number", "horse_name", "horse_id", "jockey_id", "race_date",
        "finish_raw", "odds_raw", "popularity", "weight_raw", "prize_raw",
    )
    publish_parquet(_quarantine(parsed), base + "/quarantine")
    return publish_parquet(rows, base + "/rows")


def history_rows_from_pages(pages: DataFrame, latest_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, rejections) of history pages: of each horse's latest fetch, or of one fetch per horse and time.

    Of several fetches at one time, the largest that can be read counts.
    """
    pages = pages.select("page_key", "fetched_at", "content")
    if latest_only:
        pages = src.latest_fetch(pages).select("page_key", "fetched_at", "content")
    parsed = parsed_once(pages.distinct(), "history")
    rank = F.struct(F.col("reason").isNull(), "content_bytes", "digest")
    chosen = parsed.groupBy("page_key", "fetched_at").agg(F.max(rank).getField("digest").alias("digest"))
    rows = parsed.filter(F.col("reason").isNull()).join(chosen, ["page_key", "fetched_at", "digest"], "left_semi").select(
        F.col("page_key").alias("horse_id"), "fetched_at", "row_pos", "date_raw", "race_name",
        "finish_raw", "prize_raw",
    )
    return rows, _quarantine(parsed)


def ingest_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ordered past-race rows per horse from the latest history page; unreadable
    pages are quarantined with a reason."""
    base = store_path(spark, "ingested_history", root)
    rows, rejected = history_rows_from_pages(read_table(spark, root, "horse_pages"))
    publish_parquet(rejected, base + "/quarantine")
    out = publish_parquet(rows, base + "/rows")
    return out.select("horse_id", "row_pos", "race_name", "finish_raw", "prize_raw")


CARD_PAGE_COLUMNS = [
    "race_id", "horse_number", "bracket", "horse_name", "horse_id", "sex_age", "load",
    "jockey", "jockey_id", "weight_raw", "odds_raw", "popularity_raw",
]


def card_rows_from_pages(card_pages: DataFrame, save_to: str | None = None) -> DataFrame:
    """Named card lines from the latest capture of each race; values trimmed.

    With ``save_to`` the parsed pages are kept there, and unreadable ones quarantined with the reason.
    """
    latest = src.latest_fetch(
        card_pages.select("race_id", "captured_at", "html"), key="race_id", time_col="captured_at",
        size=F.octet_length(F.encode("html", "UTF-8")),
    ).select("race_id", "captured_at", "html")
    parsed = src.parse_card_pages(latest)
    if save_to:
        parsed = publish_parquet(parsed, save_to + "/parsed")
        publish_parquet(parsed.filter("reason is not null").select("race_id", "captured_at", "reason"), save_to + "/quarantine")
    lines = parsed.filter(F.col("reason").isNull())
    named = [
        F.trim(F.get(F.col("cells"), i)).alias("horse_number_raw" if name == "horse_number_raw" else name)
        for i, name in enumerate(CARD_FIELDS) if name is not None
    ]
    out = lines.select("race_id", "row_pos", *named)
    return out.withColumn("horse_number", F.col("horse_number_raw").try_cast("int"))


def ingest_card_pages(spark: SparkSession, root: str) -> DataFrame:
    """Named card rows from rendered race-card pages; fails when no row remains."""
    rows = card_rows_from_pages(read_table(spark, root, "card_pages")).select(*CARD_PAGE_COLUMNS)
    if rows.isEmpty():
        raise ValueError("no card rows in the stored card pages")
    return rows


def union_card_sources(spark: SparkSession, root: str) -> DataFrame:
    """Card rows from rendered pages and from captured cells stacked by column name."""
    from_pages = card_rows_from_pages(read_table(spark, root, "card_pages")).select(
        F.lit("page").alias("source"), *CARD_PAGE_COLUMNS
    ).withColumn("row_pos", F.lit(None).cast("int"))
    entries = read_table(spark, root, "card_entries")
    kept = entries.filter(F.size("cells").isin(15, 17))
    named = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(CARD_FIELDS) if n is not None]
    from_entries = kept.select(F.lit("entry").alias("source"), "race_id", "row_pos", *named).withColumn(
        "horse_number", F.col("horse_number_raw").try_cast("int")
    ).drop("horse_number_raw")
    cols = ["source", "race_id", "row_pos", *[c for c in CARD_PAGE_COLUMNS if c != "race_id"]]
    return from_pages.select(*cols).unionByName(from_entries.select(*cols), allowMissingColumns=True)


def newest_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each horse's newest snapshot among extracted history and every
    accepted history page fetch; a page wins a tie. Unreadable
    pages are quarantined with the reason."""
    columns = ["horse_id", "fetched_at", "row_pos", "date_raw", "race_name", "finish_raw", "prize_raw"]
    held = read_table(spark, root, "horse_history").select(*columns).withColumn("source", F.lit("history"))
    page_rows, rejected = history_rows_from_pages(read_table(spark, root, "horse_pages"), latest_only=False)
    publish_parquet(rejected, store_path(spark, "rejected_history", root))
    rows = held.unionByName(page_rows.select(*columns).withColumn("source", F.lit("page")))
    # At equal time the page (source 'page' > 'history') wins.
    newest = rows.groupBy("horse_id").agg(F.max(F.struct("fetched_at", "source")).alias("_w"))
    return rows.join(newest.select("horse_id", "_w.*"), ["horse_id", "fetched_at", "source"], "left_semi")


def refresh_career_form(spark: SparkSession, root: str) -> DataFrame:
    """Career form per horse from its newest snapshot, held or on a stored page.

    Horses with a newer snapshot are updated in the form table kept from earlier runs.
    """
    form = newest_history_rows(spark, root).groupBy("horse_id", "source", "fetched_at").agg(
        F.avg(hist_ops.parse.parse_prize("prize_raw")).alias("avg_prize"),
        F.avg(hist_ops.parse.parse_past_finish("finish_raw").cast("double")).alias("avg_finish"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    out = form.select("horse_id", "avg_prize", "avg_finish", "n_rows", "source", F.col("fetched_at").alias("as_of"))
    return merge_newer(out, store_path(spark, "career_form", root), ["horse_id"], "as_of")


def complete_careers(spark: SparkSession, root: str) -> DataFrame:
    """Each horse's past races from its newest history, held or on a page, and from held results on days missing there."""
    def typed(rows: DataFrame, day: Column, source: str) -> DataFrame:
        return rows.select(
            "horse_id", day.alias("race_date"), "race_name", parse_prize("prize_raw").alias("prize"),
            parse_past_finish("finish_raw").alias("finish_num"), F.lit(source).alias("source"),
        )

    checkpoint_dir(spark)
    history = typed(newest_history_rows(spark, root), parse_slash_date("date_raw"), "page").checkpoint(eager=True)
    held = current_results(
        read_table(spark, root, "race_results"), ["horse_id", "race_date", "race_name", "prize_raw", "finish_raw"]
    ).filter(F.col("horse_id").isNotNull())
    missing = typed(held, F.col("race_date"), "result").join(history, ["horse_id", "race_date"], "left_anti")
    return history.unionByName(missing)


def card_runner_history_depth(spark: SparkSession, root: str) -> DataFrame:
    """Past races on each upcoming runner's newest history page, to flag thin form."""
    runners = filter_card_rows(read_table(spark, root, "card_entries")).select(
        "race_id", "row_pos", parse_finish("horse_number_raw").alias("horse_number"), "horse_id"
    )
    depth = hist_ops.form_for_runners(newest_history_rows(spark, root), runners).groupBy("horse_id").agg(
        F.count(F.lit(1)).alias("past_races"), F.max("fetched_at").alias("as_of")
    )
    joined = attach_by_key(runners, depth, "horse_id", ["past_races", "as_of"])
    return joined.withColumn("past_races", F.coalesce("past_races", F.lit(0).cast("long")))


def training_table_with_pages(
    spark: SparkSession, root: str, pattern: str = hist_ops.DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """The training table over held races and those known only from stored pages.

    Each horse's form comes from its newest snapshot, held or on a page.
    Unreadable pages and malformed runners are quarantined with a reason.
    """
    rows = ingest_result_pages(spark, root)
    held = current_results(read_table(spark, root, "race_results").select(*INGEST_COLUMNS, "fetched_at"))
    runners = held.select(*INGEST_COLUMNS).unionByName(rows)
    if runners.isEmpty():
        raise ValueError("no result rows to build from")
    history = hist_ops.form_for_runners(newest_history_rows(spark, root), runners)
    enriched = attach_by_key(runners, hist_ops.prior_form(history, pattern), "horse_id", features.FORM_COLUMNS)
    return save_training(spark, features.training_table_from_enriched(enriched), "training_table_with_pages", root)

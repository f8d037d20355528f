"""Streaming jobs.

Every job reads its source table as a file stream (in any order and batching),
runs to the end of the available input (``availableNow``), and checkpoints its
progress in the shared folder, so a restart neither loses nor repeats input.
Micro-batch results go to an append-only log (:mod:`furlong.streaming.deltalog`)
and the current table is that log merged by key. The log is the only state: a
row may arrive at any time later and still finds its key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import parse
from furlong.operators import ranking
from furlong.operators.card import CARD_FIELDS, CARD_LINE_WIDTHS
from furlong.operators.results import latest_per_key
from furlong.plans.pages import INGEST_COLUMNS
from furlong.session import read_table
from furlong.sources import pages as src
from furlong.sources.snapshots import _fs, store_path
from furlong.streaming.deltalog import merged_log, read_log, write_batch


def stream_table(spark: SparkSession, root: str, name: str, max_files: int = 256) -> DataFrame:
    """A source table read as a file stream (schema taken from the stored table),
    at most ``max_files`` new files per micro-batch."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------- results upsert

UPSERT_COLUMNS = [
    "race_id", "horse_number", "finish_raw", "odds_raw", "popularity", "weight_raw", "horse_id",
    "race_date", "fetched_at",
]


def stream_upsert_results(spark: SparkSession, root: str) -> DataFrame:
    """The current results table kept up to date from a stream of runner rows.

    Each micro-batch logs the newest row of every runner in it. The log is merged
    by key, so repeats and late corrections resolve exactly as in one batch.
    """
    base = store_path(spark, "result_stream", root)
    rows = stream_table(spark, root, "race_results").select(*UPSERT_COLUMNS)

    def newest(df: DataFrame) -> DataFrame:
        return latest_per_key(df.select(*UPSERT_COLUMNS), ["race_id", "horse_number"], "fetched_at")

    _run(rows, lambda batch, i: write_batch(newest(batch), base + "/log", i), base + "/checkpoint")
    return merged_log(spark, base + "/log", rows.schema, ["race_id", "horse_number"], newest)


# ---------------------------------------------------------------- career form

FORM_SUMS = T.StructType(
    [
        T.StructField("horse_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("prize_sum", T.DoubleType()),
        T.StructField("finish_sum", T.LongType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def stream_career_form(spark: SparkSession, root: str) -> DataFrame:
    """Career form per horse from a stream of history rows.

    Each micro-batch logs sums per snapshot ``(horse_id, fetched_at)``, so a
    snapshot whose rows arrive in several batches adds up; the form uses each
    horse's newest snapshot.
    """
    base = store_path(spark, "form_stream", root)
    rows = stream_table(spark, root, "horse_history").filter("horse_id is not null and fetched_at is not null")

    def log_sums(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("horse_id", "fetched_at").agg(
            F.sum(parse.parse_prize("prize_raw")).alias("prize_sum"),
            F.sum(parse.parse_past_finish("finish_raw").cast("long")).alias("finish_sum"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        write_batch(sums, base + "/log", batch_id)

    def newest(sums: DataFrame) -> DataFrame:
        totals = sums.groupBy("horse_id", "fetched_at").agg(
            *[F.sum(c).alias(c) for c in ("prize_sum", "finish_sum", "n_rows")]
        )
        return latest_per_key(totals, ["horse_id"], "fetched_at")

    _run(rows, log_sums, base + "/checkpoint")
    return merged_log(spark, base + "/log", FORM_SUMS, ["horse_id"], newest).select(
        "horse_id",
        (F.col("prize_sum") / F.col("n_rows")).alias("avg_prize"),
        (F.col("finish_sum") / F.col("n_rows")).alias("avg_finish"),
        "n_rows",
    )


# ------------------------------------------------------------- result pages

_RESULT_TYPES = {f.name: f.dataType for f in src.RESULT_ROW_SCHEMA.fields}
# The runner columns of an ingested page, typed as the page extractor types them.
INGEST_ROW = T.StructType(
    [T.StructField(c, _RESULT_TYPES["page_key" if c == "race_id" else c]) for c in INGEST_COLUMNS]
)
# One logged outcome per page fetch: its rejection reason, or its runner rows.
PAGE_OUTCOME = T.StructType(
    [
        T.StructField("page_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("content_bytes", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows", T.ArrayType(INGEST_ROW)),
    ]
)


def stream_ingest_result_pages(spark: SparkSession, root: str) -> DataFrame:
    """Runner rows of result pages ingested as they land, for races not yet held.

    Each micro-batch keeps the newest fetch per key within the batch, drops keys
    already held, parses the pages and logs one outcome per page (its rows, or
    its rejection reason). The current rows take, per key, the newest logged
    fetch: a newer fetch arriving later replaces older rows, an older one
    changes nothing, and a rejected newest fetch leaves no rows.
    """
    base = store_path(spark, "page_stream", root)
    held = read_table(spark, root, "race_results").select(F.col("race_id").alias("page_key")).filter(
        F.col("page_key").isNotNull()
    ).distinct()
    pages = stream_table(spark, root, "race_pages").select("page_key", "fetched_at", "content")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = src.latest_fetch(batch.join(held, "page_key", "left_anti")).persist(StorageLevel.DISK_ONLY)
        parsed = src.parse_result_pages(fresh.select("page_key", "fetched_at", "content"))
        sizes = fresh.select("page_key", "fetched_at", "content_bytes")
        outcome = parsed.groupBy("page_key", "fetched_at").agg(
            F.max("reason").alias("reason"),
            F.collect_list(
                F.when(F.col("reason").isNull(), F.struct(F.col("page_key").alias("race_id"),
                                                         *[c for c in INGEST_COLUMNS if c != "race_id"]))
            ).alias("rows"),
        )
        logged = write_batch(
            outcome.join(sizes, ["page_key", "fetched_at"]).select(*PAGE_OUTCOME.fieldNames()), base + "/log", batch_id
        )
        rejected = logged.filter(F.col("reason").isNotNull()).select("page_key", "fetched_at", "reason")
        write_batch(rejected, base + "/quarantine", batch_id)
        fresh.unpersist()

    def newest(outcomes: DataFrame) -> DataFrame:
        return latest_per_key(outcomes.select(*PAGE_OUTCOME.fieldNames()), ["page_key"], "fetched_at")

    _run(pages, handle, base + "/checkpoint")
    accepted = merged_log(spark, base + "/log", PAGE_OUTCOME, ["page_key"], newest).filter(F.col("reason").isNull())
    return accepted.select(F.explode("rows").alias("r")).select("r.*").select(*INGEST_COLUMNS)


# -------------------------------------------------------------- card picks

PICKS_SCHEMA = T.StructType(
    [
        T.StructField("race_id", T.StringType()),
        T.StructField("horse_number", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("pred_rank", T.IntegerType()),
        T.StructField("pick", T.BooleanType()),
    ]
)


CARD_EVENT = T.StructType(
    [
        T.StructField("is_line", T.BooleanType()),
        T.StructField("race_id", T.StringType()),
        T.StructField("horse_number", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("part", T.IntegerType()),
    ]
)
EVENT_PARTS = 64  # folders that each batch of card events is dealt to by race


def stream_card_picks(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Ranked picks kept current as card lines and production scores arrive.

    Lines and scores share one stream and one log, dealt to folders by race. Each
    micro-batch ranks the races it touches again, from every line and score logged
    for them, reading only their folders, and logs their picks. The current picks take each race's most recent ranking. A line
    whose horse number cannot be read stays on the card, without a score.
    """
    base = store_path(spark, "pick_stream", root)
    number = F.trim(F.get(F.col("cells"), CARD_FIELDS.index("horse_number_raw"))).try_cast("int")
    lines = stream_table(spark, root, "card_entries").filter(F.size("cells").isin(*CARD_LINE_WIDTHS)).select(
        F.lit(True).alias("is_line"), "race_id", number.alias("horse_number"), F.lit(None).cast("double").alias("score")
    )
    scores = stream_table(spark, root, "runner_scores").filter(F.col("candidate_id").isNull()).select(
        F.lit(False).alias("is_line"), "race_id", "horse_number", "score"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        dealt = batch.withColumn("part", F.pmod(F.xxhash64("race_id"), F.lit(EVENT_PARTS)).cast("int"))
        logged = write_batch(dealt, base + "/events", batch_id, by=["part"])
        touched = logged.select(F.col("race_id").alias("race")).distinct()
        parts = [r["part"] for r in logged.select("part").distinct().collect()]
        known = read_log(spark, base + "/events", CARD_EVENT).filter(F.col("part").isin(parts)).join(
            touched, F.col("race_id").eqNullSafe(F.col("race")), "left_semi"
        )
        card = known.filter("is_line").select("race_id", "horse_number")
        prod = known.filter("not is_line").dropDuplicates(["race_id", "horse_number"]).select("race_id", "horse_number", "score")
        ranked = ranking.rank_in_race(card.join(prod, ["race_id", "horse_number"], "left"))
        write_batch(ranking.add_picks(ranked, "top_k", k).select(*PICKS_SCHEMA.fieldNames()), base + "/picks", batch_id)

    def newest(picks: DataFrame) -> DataFrame:
        last = picks.groupBy(F.col("race_id").alias("race")).agg(F.max("batch_id").alias("last"))
        current = F.col("race_id").eqNullSafe(F.col("race")) & (F.col("batch_id") == F.col("last"))
        return picks.join(last, current, "left_semi")

    _run(lines.unionByName(scores), handle, base + "/checkpoint")
    return merged_log(spark, base + "/picks", PICKS_SCHEMA, ["race_id"], newest)

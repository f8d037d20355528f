"""Exact duplicates found through an extendible-hash index on shared files.

Each document becomes an index entry: a 64-bit key of its normalised text, a
SHA-256 digest and its length. Buckets are key ranges. A bucket with too many
keys splits by one more leading key bit, which doubles the directory, so every
bucket holds a bounded number of keys however large the table grows. Documents
whose keys chain together are compared byte by byte before they count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import broadcast_if_small, save
from furlong.session import read_table

#: Keys a bucket holds before it splits.
BUCKET_KEYS = 50_000
#: Leading key bits the directory can use; it has at most 2**16 entries.
DIRECTORY_BITS = 16


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line breaks; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for mark in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def bucket_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The bucket (``depth``, ``bucket``) of each ``cell`` of leading key bits.

    Doubling the directory again and again until no bucket is overfull ends at
    the shortest prefix holding at most ``bucket_keys`` keys, which is found
    here for all cells at once. Keys that share all bits stay in one bucket.
    """
    cells = keys.groupBy("cell").agg(F.count("*").alias("keys"))
    prefixes = cells.select(
        "cell", "keys", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(cell, {DIRECTORY_BITS} - depth)"))
    held = prefixes.groupBy("depth", "prefix").agg(F.sum("keys").alias("held"))
    fits = (F.col("held") <= bucket_keys) | (F.col("depth") == DIRECTORY_BITS)
    return (
        prefixes.join(held, ["depth", "prefix"])
        .filter(fits)
        .groupBy("cell")
        .agg(F.min("depth").alias("depth"))
        .withColumn("bucket", F.expr(f"shiftleft(shiftright(cell, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)"))
    )


def build_index(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index entries of ``docs`` in key order, each file owning a key range."""
    text = without_white_space(F.col("text"))
    entries = save(
        docs.select(
            "doc_id",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            F.xxhash64(text).alias("key"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ).withColumn("cell", F.expr(f"cast(shiftrightunsigned(key, {64 - DIRECTORY_BITS}) as int)")),
        "exact_entries",
    )
    directory = bucket_directory(entries.select("cell", "key").distinct(), bucket_keys)
    return save(
        # At most 2**16 directory entries, so every task can hold them.
        entries.join(F.broadcast(directory), "cell").repartitionByRange("bucket", "key", "doc_id"),
        "exact_index",
    )


def exact_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, ...), which equal document stays.

    Texts are equal when they match after removing white space; null counts as
    empty, and empty texts equal one another. The longest original text stays,
    then the smallest doc_id. Returns doc_id, keep_id, group_size, kept,
    text_sha256, bucket; a repeated row is returned each time it occurs.
    """
    index = build_index(docs, bucket_keys)
    chained = index.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    text = without_white_space(F.col("text"))
    # Rows are counted per key and text before they move, so a text held by a
    # large part of the table reaches its owner once per task.
    compared = (
        docs.select(text.alias("content"))
        .withColumn("key", F.xxhash64("content"))
        .join(broadcast_if_small(chained), "key", "left_semi")
        .groupBy("key", "content")
        .agg(F.count("*").alias("group_size"))
        .select("key", F.unhex(F.sha2("content", 256)).alias("digest"), "group_size")
    )
    keepers = index.groupBy("key", "digest").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best")
    )
    groups = keepers.join(compared, ["key", "digest"], "left").select(
        "key", "digest", (-F.col("best.order")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
    return index.join(groups, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "bucket",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Of the rows that repeat the doc_id that stays, the longest text stays.
    """
    rows = exact_copies(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    marked = save(rows.agg(F.first("kept").alias("stays"), F.count("*").alias("n")).filter("n > 1 or not stays"), "exact_marked")
    digest = F.sha2(without_white_space(docs["text"]), 256)
    same = docs["doc_id"].eqNullSafe(marked["id"]) & (digest == marked["digest"])
    repeated = docs.join(broadcast_if_small(marked.filter("stays")), same, "left_semi")
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length(F.coalesce("text", F.lit(""))), "text")).alias("row")
    repeated = repeated.groupBy("doc_id", F.sha2(without_white_space(F.col("text")), 256).alias("digest")).agg(longest)
    return docs.join(broadcast_if_small(marked), same, "left_anti").union(repeated.select("row.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(read_table(spark, root, "documents"))

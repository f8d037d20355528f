"""Benchmark passages in training text, found with a positional inverted index.

The index stores a posting (term, doc_id, pos) for every occurrence of a term.
A phrase is looked up from its rarest terms: their posting lists, each shifted
by the term's offset in the phrase, are intersected first, and only places that
survive are compared with the lists of the phrase's common terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furlong.llm.tables import broadcast_if_small, save
from furlong.session import read_table

#: Letters and digits, and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
#: Rarest terms of a window whose posting lists are intersected first.
RAREST = 3
#: The posting that marks the end of a document; its position is the document's length.
END = ""


def words(text: Column) -> Column:
    """The words of ``text`` with only A-Z lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # lower() is many times faster and the same for text that is all ASCII.
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)
    return F.regexp_extract_all(folded, F.lit(WORD), F.lit(0))


def build_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Write the postings of ``docs`` (doc_id, text), of ``terms`` (term) only if given.

    Each file indexes the documents of one part of the table, so building the
    index moves no data. Every document also has an END posting.
    """
    tokens = docs.select("doc_id", F.posexplode(F.concat(words(F.col("text")), F.array(F.lit(END)))).alias("pos", "term"))
    if terms is not None:
        wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.lit(END).alias("term"))).distinct()
        tokens = tokens.join(broadcast_if_small(wanted), "term", "left_semi")
    return save(tokens.select("term", "doc_id", "pos"), "postings")


def phrase_terms(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows item_id, version, q, term, need: the words of each distinct item text.

    ``need`` is how many consecutive words make a match: ``window``, or all
    words of a shorter item. Items without words have no rows.
    """
    version = F.xxhash64(F.coalesce("text", F.lit(""))).alias("version")
    return (
        items.select("item_id", version, words(F.col("text")).alias("words"))
        .dropDuplicates(["item_id", "version"])
        .select("item_id", "version", F.least(F.size("words"), F.lit(window)).alias("need"), F.posexplode("words").alias("q", "term"))
    )


def phrase_matches(postings: DataFrame, phrases: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every run of at least ``need`` words that a document shares with an item.

    Returns doc_id, item_id, first and last (word positions in the document).
    """
    item = ["item_id", "version"]
    place = ["doc_id", *item, "shift"]
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy(*item).orderBy("q").rowsBetween(0, window - 1)
    ranked = phrases.join(counts, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    windows = ranked.select(*item, "q", "need", F.collect_list(F.struct("n", "q", "term")).over(ahead).alias("w")).filter(F.size("w") >= F.col("need"))
    rarest = windows.select(
        *item, F.least("need", F.lit(RAREST)).alias("need"), F.explode(F.slice(F.array_sort("w"), 1, RAREST)).alias("r")
    ).select(*item, "need", "r.q", "r.term").distinct()
    candidates = (
        postings.join(broadcast_if_small(rarest), "term")
        .groupBy("doc_id", *item, (F.col("pos") - F.col("q")).alias("shift"), "need")
        .agg(F.count("*").alias("found"))
        .filter("found >= need")
        .select(*place)
    )
    candidates = save(candidates, "phrase_candidates")
    expected = candidates.join(broadcast_if_small(phrases), item).select(
        *place, "q", "need", "term", (F.col("shift") + F.col("q")).alias("pos")
    )
    listed = postings.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi").distinct()
    found = expected.join(listed, ["doc_id", "pos", "term"])
    run = F.col("q") - F.row_number().over(Window.partitionBy(*place).orderBy("q"))
    return (
        found.withColumn("run", run)
        .groupBy(*place, "run", "need")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
        .filter("last - first + 1 >= need")
        .select("doc_id", "item_id", "first", "last")
    )


def proximity_matches(postings: DataFrame, phrases: DataFrame, within: int = 50, terms: int = 5) -> DataFrame:
    """Places where an item's rarest terms stand near each other in any order.

    A place is an occurrence of the item's rarest term with its ``terms`` - 1
    next rarest distinct terms at most ``within`` words away. Returns doc_id,
    item_id, pos. Items with fewer distinct terms need all they have.
    """
    item = ["item_id", "version"]
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*item).orderBy("n", "term")
    ranked = (
        phrases.select(*item, "term").distinct().join(counts, "term", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= terms)
        .withColumn("wanted", F.count("*").over(Window.partitionBy(*item)))
    )
    near = postings.join(broadcast_if_small(ranked), "term").withColumn("block", F.floor(F.col("pos") / within))
    centres = near.filter("rank = 1").select(
        "doc_id", *item, "wanted", F.col("pos").alias("centre"), F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block")
    )
    return (
        centres.join(near.select("doc_id", *item, "block", "pos", "term"), ["doc_id", *item, "block"])
        .filter(F.abs(F.col("pos") - F.col("centre")) <= within)
        .groupBy("doc_id", *item, "centre", "wanted")
        .agg(F.count_distinct("term").alias("found"))
        .filter("found = wanted")
        .select("doc_id", "item_id", F.col("centre").alias("pos"))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, share: int = 20) -> DataFrame:
    """How much of each document (doc_id, text) repeats benchmark ``items`` (item_id, text).

    A word is hit when it lies in ``window`` consecutive words of an item, or in
    a whole shorter item. A document is contaminated when at least one in
    ``share`` of its words is hit. Null texts have no words. Rows that repeat a
    doc_id are reported once. Returns doc_id, n_words, n_hit, n_items,
    items_sha256 (of the ids in string order, comma-joined) and contaminated.
    """
    phrases = save(phrase_terms(items, window), "phrases")
    postings = build_postings(docs, phrases)
    matches = save(phrase_matches(postings, phrases, window), "phrase_matches")
    hit = (
        matches.select("doc_id", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
        .groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    named = matches.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lengths = postings.filter(F.col("term") == END).groupBy("doc_id").agg(F.max("pos").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return lengths.join(hit.join(named, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept."""
    found = contamination(docs, items).filter("contaminated").select("doc_id")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats a benchmark passage."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

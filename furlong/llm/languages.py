"""Language of web pages, from their text, markup, address and host together.

Text likelihoods come from byte-trigram counts of documents whose language is
known. They are combined with how often each language goes with the language
declared in the markup and with the code in the address, and with a host prior
that leans on the host's domain, the domain's suffix and the whole web in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import save
from furlong.llm.words import LOWER, byte_slices
from furlong.session import read_table, ship_package

CELLS = 1 << 14
#: Votes that a wider level adds to the counts of the level below it.
LEAN = 5.0


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """A table cell for each byte and the two before it, letters lower-cased."""
    low = LOWER[data].astype(np.uint32)
    before = np.roll(low, 1)
    return ((low + before * 256 + np.roll(before, 1) * 65536) * np.uint32(2654435761)) >> np.uint32(18)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (lang, text) and each one's log-probabilities of the trigram cells."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["lang"].dictionary_encode()
            codes, totals = names.indices.to_numpy(), np.zeros((len(names.dictionary), CELLS), np.int64)
            for first, data, offsets in byte_slices(batch["text"]):
                rows = np.repeat(codes[first : first + len(offsets) - 1], np.diff(offsets))
                totals += np.bincount(rows * CELLS + trigram_cells(data), minlength=totals.size).reshape(totals.shape)
            name, cell = np.nonzero(totals)
            yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(name)), pa.array(cell.astype(np.int32)), pa.array(totals[name, cell])], ["lang", "cell", "n"])

    counted = docs.filter("lang is not null").select("lang", "text").mapInArrow(run, "lang string, cell int, n long")
    rows = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()  # at most CELLS rows a language
    languages = sorted(rows["lang"].unique())
    totals = np.full((len(languages), CELLS), 0.5)
    totals[np.searchsorted(languages, rows["lang"]), rows["cell"]] += rows["n"]
    return languages, np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Rows page_id, language, text: each language's log-likelihood of a page's text.

    Each byte is part of three trigrams, so their sum counts a third.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch["text"]):
                cells, scores = trigram_cells(data), np.empty((len(offsets) - 1, len(languages)))
                for column, model in enumerate(table):
                    sums = np.append(0, np.cumsum(model[cells], dtype=np.float64))
                    scores[:, column] = np.diff(sums[offsets]) / 3
                rows = np.repeat(np.arange(first, first + len(scores)), len(languages))
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"].take(pa.array(rows)), pa.array(languages * len(scores), pa.string()), pa.array(scores.ravel())], ["page_id", "language", "text"]
                )

    return pages.select("page_id", "text").mapInArrow(run, "page_id long, language string, text double")


def visible_text(html: Column) -> Column:
    """``html`` without scripts, styles and tags."""
    bare = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b.*?</\1>", " ")
    return F.regexp_replace(bare, "<[^>]*>", " ")


def clues(pages: DataFrame) -> DataFrame:
    """Rows page_id with declared (markup language), code (in the address), host, domain, suffix."""
    url = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(url, r"^[a-z]+://([^/:?#]+)", 1)
    return pages.select(
        "page_id",
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)).alias("declared"),
        F.regexp_extract(url, r"^[a-z]+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1).alias("code"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
    )


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of each page (page_id, url, html), learnt from ``docs`` (lang, text).

    Returns page_id, language, probability and text_language, what the text says
    alone. A page without text is judged by its other clues. Ties go to the
    first language by name. Repeated page_ids are judged together. Without any
    document of known language there are no rows.
    """
    languages, table = train(docs)
    texts = pages.select("page_id", visible_text(F.col("html")).alias("text"))
    evidence = text_evidence(texts, languages, table).groupBy("page_id", "language").agg(F.sum("text").alias("text"))
    best = evidence.groupBy("page_id").agg(F.max("text").alias("best"))
    share = F.exp(F.col("text") - F.col("best"))
    votes = evidence.join(best, "page_id").withColumn("share", share)
    total = votes.groupBy("page_id").agg(F.sum("share").alias("total"))
    votes = votes.join(total, "page_id").withColumn("vote", F.col("share") / F.col("total"))
    votes = save(votes.join(clues(pages).dropDuplicates(["page_id"]), "page_id").drop("best", "share", "total"), "language_votes")

    everywhere = votes.groupBy("language").agg(F.sum("vote").alias("all"))
    pages_in_all = F.greatest(F.lit(1.0), F.lit(float(everywhere.agg(F.sum("all")).first()[0] or 0)))
    judged = votes.join(F.broadcast(everywhere), "language")  # a row for each language
    for clue in ("declared", "code"):  # how often pages of a language carry this clue
        seen = votes.groupBy("language", clue).agg(F.sum("vote").alias(f"{clue}_votes"))
        judged = judged.join(seen, ["language", clue]).withColumn(f"{clue}_fit", F.log((F.col(f"{clue}_votes") + 0.5) / (F.col("all") + 0.5 * CELLS**0.5)))
    prior = F.col("all") / pages_in_all
    for level in ("suffix", "domain", "host"):  # each level leans on the wider one
        held = votes.groupBy(level, "language").agg(F.sum("vote").alias(f"{level}_votes"))
        sizes = held.groupBy(level).agg(F.sum(f"{level}_votes").alias(f"{level}_pages"))
        judged = judged.join(held.join(sizes, level), [level, "language"])
        # A page's own vote is left out: its text already counts.
        others = F.greatest(F.lit(0.0), F.col(f"{level}_votes") - F.col("vote"))
        prior = (others + LEAN * prior) / (F.greatest(F.lit(0.0), F.col(f"{level}_pages") - 1) + LEAN)
    judged = judged.select("page_id", "language", "text", (F.col("text") + F.col("declared_fit") + F.col("code_fit") + F.log(prior + 1e-9)).alias("score"))
    first = F.struct("score", F.translate("language", "abcdefghijklmnopqrstuvwxyz", "zyxwvutsrqponmlkjihgfedcba"), "language")
    found = judged.groupBy("page_id").agg(F.max(first).alias("top"), F.max_by("language", "text").alias("text_language"), F.collect_list("score").alias("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda done, score: done + F.exp(score - F.col("top.score")))
    return found.select("page_id", F.col("top.language").alias("language"), (1 / odds).alias("probability"), "text_language")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page."""
    return identify(read_table(spark, root, "pages"), read_table(spark, root, "documents"))

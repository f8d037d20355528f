"""Text quality from the perplexity of a Kneser-Ney n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of order four over characters.
Its counts stay spread over the cluster: grams, their contexts and their shorter forms
are grouped and joined by key. Tasks hold the probabilities of the most frequent
grams; those of others are joined to the documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.llm.tables import broadcast_if_small, save
from furlong.llm.words import byte_slices, mix
from furlong.session import read_table, ship_package

#: Bits of a character in a gram: three characters fit a long, the fourth stands apart.
BITS = 21
#: Most frequent grams whose probabilities every task holds.
HELD_GRAMS = 1 << 21
#: Share of trusted documents of a language allowed outside either threshold.
TAIL = 0.0005
#: Length at which chance and style move a text's log-perplexity equally far.
STYLE_LENGTH = 1024
#: Trusted documents from which a language's own centre and spread are known well enough.
OWN_ROWS = 100


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 texts as code points plus one, and where each text starts among them."""
    begins = (data & 0xC0) != 0x80
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(begins, out=before[1:])
    first = np.flatnonzero(begins)
    code = data[first].astype(np.int64)
    wide = np.flatnonzero(code >= 0xC0)
    lead, at, padded = code[wide], first[wide], np.append(data, np.zeros(3, np.uint8))
    more = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    lead &= 0x3F >> more
    for k in (1, 2, 3):
        lead = np.where(more >= k, lead << 6 | padded[at + k] & 0x3F, lead)
    code[wide] = np.minimum(lead, 0x10FFFF)
    return code + 1, before[offsets]


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character, the third one before it, the last three up to it as one number, and where each text starts.

    Zeros stand before a text.
    """
    symbol, starts = symbols(data, offsets)
    firsts = starts[:-1][starts[:-1] < starts[1:]]
    rest, before = symbol.copy(), symbol
    for place in (1, 2, 3):
        before = np.roll(before, 1)
        before[firsts] = 0
        if place < 3:
            rest |= before << BITS * place
    return before, rest, starts


def gram_keys(head: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """One 64-bit key for each gram."""
    return mix(rest.astype(np.uint64)) + mix(head.astype(np.uint64) + np.uint64(1 << 40))


def count_grams(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every gram of ``docs`` (doc_id, text): rows head, rest, seen, and n, how often ``trusted`` (doc_id) texts have it."""
    ship_package(docs.sparkSession)
    marked = docs.select("doc_id", "text").join(trusted.select("doc_id", F.lit(True).alias("good")), "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch["good"].to_numpy(zero_copy_only=False)
            for row, data, offsets in byte_slices(batch["text"]):
                head, rest, starts = grams(data, offsets)
                keys, of = gram_keys(head, rest), np.repeat(good[row : row + len(starts) - 1], np.diff(starts))
                for kind in (False, True):
                    at = np.flatnonzero(of == kind)
                    _, where, n = np.unique(keys[at], return_index=True, return_counts=True)
                    columns = [pa.array(head[at[where]], pa.int32()), pa.array(rest[at[where]]), pa.array(n), pa.array(n * kind)]
                    yield pa.RecordBatch.from_arrays(columns, ["head", "rest", "seen", "n"])

    found = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(run, "head int, rest long, seen long, n long")
    return found.groupBy("head", "rest").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def _interpolated(table: DataFrame, context: list[Column], lower: Column) -> DataFrame:
    """Add ``p``: discounted counts within their context, and what is left by the ``lower`` order's probabilities."""
    one, two, three, four = (max(1, k) for k in table.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    share = one / (one + 2 * two)
    steps = [1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
    discounts = [min(max(step, 0.1), float(most)) for most, step in enumerate(steps, 1)]
    taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    within = Window.partitionBy(*context)
    total, left = F.sum("n").over(within), F.sum(taken).over(within)
    return table.withColumn("p", F.when(total > 0, (F.col("n") - taken + left * lower) / total).otherwise(lower))


def probabilities(counts: DataFrame) -> DataFrame:
    """Probability ``p`` of each gram of ``counts``: that of its last character given the three before it.

    A context has at most as many rows as there are characters. Shorter grams count in how many contexts they occur.
    """
    tables, longer = [], counts.withColumnRenamed("rest", "key")
    for length in (3, 2, 1):
        key = F.col("key").bitwiseAND(F.lit(2 ** (BITS * length) - 1)).alias("key")
        longer = longer.groupBy(key).agg(F.count_if(F.col("n") > 0).alias("n"))
        tables.append(longer)
    uniform = F.lit(1 / max(1, tables[-1].count()))
    known = _interpolated(tables.pop(), [F.shiftright("key", BITS)], uniform)
    for length, table in ((1, tables.pop()), (2, tables.pop()), (3, None)):
        lower = known.select(F.col("key").alias("shorter"), F.col("p").alias("lower"))
        table = counts.withColumn("key", F.col("rest")) if table is None else table
        joined = table.withColumn("shorter", F.col("key").bitwiseAND(F.lit(2 ** (BITS * length) - 1))).join(lower, "shorter")
        context = [F.shiftright("key", BITS), *([F.col("head")] if length == 3 else [])]
        known = _interpolated(joined, context, F.col("lower")).drop(*lower.columns)
    return known.select("head", "rest", "seen", "p")


def perplexities(docs: DataFrame, model: DataFrame, held: int = HELD_GRAMS) -> DataFrame:
    """Perplexity per character of every row of ``docs`` (doc_id, lang, text) by the ``probabilities`` of their grams.

    Tasks hold about ``held`` grams at most. Empty and null texts have perplexity null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n = model.count()
    least = 0 if n <= held else model.approxQuantile("seen", [1 - held / n], 0.001)[0]
    table = model.filter(F.col("seen") > least).select("head", "rest", F.log("p").cast("float").alias("p")).toArrow()
    keys = gram_keys(table["head"].to_numpy(), table["rest"].to_numpy())
    order = np.argsort(keys)
    # The last key stands for grams that are not held.
    shared = spark.sparkContext.broadcast(
        (np.append(keys[order], np.uint64(2**64 - 1)), np.append(table["p"].to_numpy()[order], np.float32(0)))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, chances = shared.value
        for batch in batches:
            for row, data, offsets in byte_slices(batch["text"]):
                head, rest, starts = grams(data, offsets)
                wanted = gram_keys(head, rest)
                at = np.searchsorted(keys, wanted)
                other = np.flatnonzero(keys[at] != wanted)
                at[other] = len(keys) - 1
                running = np.zeros(len(at) + 1)
                np.cumsum(chances[at], out=running[1:])
                rare = pa.StructArray.from_arrays([pa.array(head[other], pa.int32()), pa.array(rest[other])], ["head", "rest"])
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(other, starts), pa.int32()), rare)
                some = batch.slice(row, len(starts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [some["id"], some["doc_id"], some["lang"], pa.array(np.diff(starts), pa.int64()), pa.array(np.diff(running[starts])), rare],
                    ["id", "doc_id", "lang", "length", "total", "rare"],
                )

    rows = docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", "lang", "text")
    schema = "id long, doc_id long, lang string, length long, total double, rare array<struct<head: int, rest: long>>"
    summed = rows.mapInArrow(run, schema)
    if least:
        summed = save(summed, "held_sums")
        others = summed.select("id", F.explode("rare").alias("gram")).select("id", "gram.*")
        others = others.join(model.filter(F.col("seen") <= least), ["head", "rest"]).groupBy("id").agg(F.sum(F.log("p")).alias("others"))
        summed = summed.join(others, "id", "left").withColumn("total", F.col("total") + F.coalesce("others", F.lit(0.0)))
    return summed.select("doc_id", "lang", "length", F.when(F.col("length") > 0, F.exp(-F.col("total") / F.col("length"))).alias("perplexity"))


def thresholds(trusted: DataFrame, tail: float) -> DataFrame:
    """Usual log-perplexity of each language's ``trusted`` rows and the ``tail`` quantiles around it.

    Rows lang, n, centre, low, high, where lang null stands for all languages
    together. Distances from the centre count in units of ``deviation_unit``.
    A language of fewer than 1 / ``tail`` rows has no such quantiles; it takes those of
    all languages, each measured by its own spread, and scales them by its spread.
    Languages of fewer than ``OWN_ROWS`` rows are left out.
    """
    known = trusted.filter("perplexity is not null").select("lang", "length", F.log("perplexity").alias("x"))
    known = known.filter("lang is not null").union(known.withColumn("lang", F.lit(None).cast("string")))
    centres = known.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("x", 0.5, 100_000).alias("centre"))
    distance = (F.col("x") - F.col("centre")) / deviation_unit(F.col("length"))
    placed = known.join(F.broadcast(centres), F.col("lang").eqNullSafe(F.col("of"))).select("lang", "centre", distance.alias("d"))
    ends = [tail, 1 - tail]
    found = placed.groupBy("lang").agg(
        F.count("*").alias("n"), F.first("centre").alias("centre"), F.percentile_approx(F.abs("d"), 0.5, 100_000).alias("spread"),
        F.percentile_approx("d", ends, 100_000).alias("q"),
    ).filter((F.col("n") >= OWN_ROWS) & (F.col("spread") > 0) | F.col("lang").isNull())
    spreads = F.broadcast(found.select("lang", "spread"))  # a row for each language
    shape = placed.join(spreads, "lang").agg(F.percentile_approx(F.col("d") / F.col("spread"), ends, 100_000).alias("shape"))
    scaled = F.transform("shape", lambda end: end * F.col("spread"))
    q = F.when((F.col("n") * tail >= 1) | F.col("lang").isNull(), F.col("q")).otherwise(scaled)
    return found.join(F.broadcast(shape)).select("lang", "n", "centre", q[0].alias("low"), q[1].alias("high"))


def deviation_unit(length: Column) -> Column:
    """How far log-perplexity strays at a length, up to a factor: chance in short texts, style in long ones."""
    return F.sqrt(1 / length + 1 / F.lit(STYLE_LENGTH))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents of quality 1 that are not labelled toxic."""
    trusted = labels.filter("quality = 1").select("doc_id").distinct()
    if "toxic" in labels.columns:
        trusted = trusted.join(labels.filter("toxic = 1"), "doc_id", "left_anti")
    return trusted


def rate_quality(docs: DataFrame, labels: DataFrame, tail: float = TAIL) -> DataFrame:
    """Accept or reject each document (doc_id, lang, text) by its perplexity.

    ``labels`` (doc_id, quality and optionally toxic) names the trusted
    documents, see ``trusted_ids``. A document is accepted when its perplexity,
    adjusted for its length, lies between the ``tail`` and 1 - ``tail``
    quantiles of trusted documents of its language, see ``thresholds``. A language
    with fewer than ``OWN_ROWS`` of them, and language null, are held against
    trusted documents of all languages. Empty texts, and all texts when
    nothing is trusted, are accepted.
    """
    trusted = broadcast_if_small(trusted_ids(labels))
    model = save(probabilities(save(count_grams(docs, trusted), "gram_counts")), "gram_chances")
    rated = save(perplexities(docs, model), "perplexities")
    found = save(thresholds(rated.join(trusted, "doc_id", "left_semi"), tail), "thresholds")
    own = found.filter("lang is not null").select("lang", F.struct("centre", "low", "high").alias("own"))
    shared = found.filter("lang is null").select(F.struct("centre", "low", "high").alias("shared"))
    bounds = F.coalesce("own", "shared")
    unit = deviation_unit(F.greatest("length", F.lit(1)))
    placed = rated.join(F.broadcast(own), "lang", "left").join(F.broadcast(shared), F.lit(True), "left").select(
        "doc_id", "lang", "perplexity", *(F.exp(bounds["centre"] + bounds[side] * unit).alias(f"{side}est") for side in ("low", "high"))
    )
    # The margin keeps rounding from rejecting the documents that set the bounds.
    outside = (F.col("perplexity") < F.col("lowest") * (1 - 1e-9)) | (F.col("perplexity") > F.col("highest") * (1 + 1e-9))
    return placed.withColumn("accepted", ~F.coalesce(outside, F.lit(False)))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents, all columns kept."""
    rejected = rate_quality(docs, labels).filter("not accepted").select("doc_id")
    return docs.join(broadcast_if_small(rejected), "doc_id", "left_anti")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough to train on."""
    return rate_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))

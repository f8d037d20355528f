"""Removal of long byte strings that occur earlier in the corpus.

A string of LENGTH bytes is found by its anchor: the 32-byte piece in it with
the smallest hash, which is the same wherever the string occurs. Neighbouring
strings that share an anchor form a run. Runs of equal bytes are repeated as a
whole; only runs whose anchor also occurs in other surroundings, such as the
edges of a repeated passage, are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furlong.llm.tables import save
from furlong.llm.words import _BYTE_VALUES, _MULTIPLIER, _powers, byte_slices, mix
from furlong.session import read_table, ship_package

LENGTH = 100
PIECE = 32
#: Runs, of two numbers each, up to which they are sent to every executor.
BROADCAST_RUNS = 2_000_000


class Hashes:
    """Hashes of any part of ``data``, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), out=self.sums[1:])
        self.inverse = _powers(pow(_MULTIPLIER, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def anchors(pieces: np.ndarray, width: int) -> np.ndarray:
    """For each place, the first of the smallest of ``width`` consecutive piece hashes."""
    place = np.arange(len(pieces), dtype=np.uint64)
    least, held = (pieces >> np.uint64(32) << np.uint64(32)) | place, 1
    while held < width:
        step = min(held, width - held)
        least = np.minimum(least[: len(least) - step], least[step:])
        held += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of strings, anchor hash and content hash of each run."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes, size = Hashes(data), min(PIECE, length)
    begin = np.arange(len(data) - size + 1)
    pieces = hashes.of(begin, begin + size)
    at = anchors(pieces, length - size + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + length <= offsets[1:][text])
    new = np.ones(len(starts), bool)
    new[1:] = (at[starts[1:]] != at[starts[:-1]]) | (text[starts[1:]] != text[starts[:-1]])
    first = starts[new]
    count = np.diff(np.append(np.flatnonzero(new), len(starts)))
    anchor = pieces[at[first]]
    content = hashes.of(first, first + count + length - 1) ^ mix((at[first] - first + 1024 * count).astype(np.uint64))
    return text[first], first - offsets[text[first]], count, anchor, content


def repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs that occur before (``later``) or whose anchor stands in other surroundings (``mixed``)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["doc_id"].to_numpy(), []
            for first, data, offsets in byte_slices(batch["text"]):
                text, *rest = runs(data, offsets, length)
                parts.append((ids[first + text], *rest))
            if parts:
                doc, start, count, anchor, content = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.lexsort((start, doc, content))
                doc, start, count, anchor, content = (x[order] for x in (doc, start, count, anchor, content))
                once = np.ones(len(doc), bool)  # a repeated row is no earlier text of itself
                once[1:] = (content[1:] != content[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
                doc, start, count, anchor, content = (x[once] for x in (doc, start, count, anchor, content))
                again = np.zeros(len(doc), bool)
                again[1:] = content[1:] == content[:-1]
                # Repeats seen here are settled, so a hot passage reaches its owner once per batch.
                owner = np.where(again, mix((doc + start).astype(np.uint64)), anchor)
                columns = [doc, start, count, owner.view(np.int64), content.view(np.int64), again]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "n", "owner", "content", "again"])

    found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, n long, owner long, content long, again boolean")
    same = Window.partitionBy("owner", "content").orderBy("doc_id", "start")
    owned = Window.partitionBy("owner")
    found = found.withColumn("later", F.col("again") | (F.rank().over(same) > 1))
    found = found.withColumn("mixed", F.min("content").over(owned) != F.max("content").over(owned))
    return save(found.filter("later or mixed").select("doc_id", "start", "n", "later", "mixed"), "repeated_runs")


def _with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    lists = rows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    lists = lists.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"))
    few = rows.limit(BROADCAST_RUNS + 1).count() <= BROADCAST_RUNS
    return docs.select("doc_id", "text").join(F.broadcast(lists) if few else lists, "doc_id", how)


def joined_runs(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, start, n) with runs that follow each other directly made one."""
    order = Window.partitionBy("doc_id").orderBy("start")
    opens = F.coalesce((F.lag(F.col("start") + F.col("n")).over(order) < F.col("start")).cast("int"), F.lit(1))
    rows = rows.withColumn("opens", opens).withColumn("group", F.sum("opens").over(order))
    return rows.groupBy("doc_id", "group").agg(
        F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start")).alias("n")
    ).drop("group")


def repeated_single_strings(docs: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Starts of strings in the ``candidates`` runs that occur earlier in another of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, starts, counts in zip(*(batch[c] for c in ("doc_id", "text", "starts", "counts")), strict=True):
                first, n = np.array(starts.as_py()), np.array(counts.as_py())
                at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = Hashes(np.frombuffer(text.as_py().encode(), np.uint8)).of(at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc.as_py())), pa.array(at), pa.array(hashes.view(np.int64))], ["doc_id", "start", "content"]
                )

    strings = _with_lists(docs, candidates, "inner").mapInArrow(run, "doc_id long, start long, content long")
    order = Window.partitionBy("content").orderBy("doc_id", "start")
    return strings.withColumn("place", F.rank().over(order)).filter("place > 1").select("doc_id", "start", F.lit(1).cast("long").alias("n"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text every byte of a ``length``-byte string that starts earlier.

    Earlier means in a document of smaller doc_id, or before it in the same one.
    Overlaps count, and strings are judged on the texts as given. Null texts are
    empty. A repeated row is the same document, so its copies are all treated
    alike; different texts need different doc_ids. Returns doc_id, n_bytes,
    n_removed, n_spans and kept (the remaining bytes).
    """
    found = repeated_runs(docs, length)
    single = repeated_single_strings(docs, found.filter("mixed and not later").select("doc_id", "start", "n"), length)
    spans = save(joined_runs(found.filter("later").select("doc_id", "start", "n").union(single)), "repeated_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, counts in zip(*(batch[c] for c in ("text", "starts", "counts")), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if not starts.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                first, n = np.array(starts.as_py()), np.array(counts.as_py())
                edges = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + length - 1, minlength=len(data) + 1)
                covered = np.cumsum(edges)[: len(data)] > 0
                spans = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[0])
                rows.append((len(data), int(covered.sum()), spans, data[~covered].tobytes()))
            sizes, removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return _with_lists(docs, spans, "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Byte-level BPE encoding and decoding with a given rank file.

A long document is cut into overlapping chunks that are encoded in parallel.
Wherever tokenising starts, a letter followed by white space or punctuation ends
a pre-token, so the boundaries found by two neighbouring chunks agree from the
first such place in their overlap; the chunks are stitched there.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.session import read_table, ship_package

#: Splits text into pre-tokens, each encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 4_096
#: Where chunks can be stitched, for Spark and Python alike: a letter (Latin, Greek, Cyrillic, Hebrew,
#: Arabic, Devanagari, Thai, kana, Han or Hangul), then ASCII white space or punctuation, or a CJK stop or comma.
SEAM = "[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώА-ҁҊ-ԣא-תء-يक-हก-ะぁ-ゖァ-ヺ一-龥가-힣][ \\t\\n\\r!-/:-@、。，．]"


@lru_cache(maxsize=2)
def encoder(rank_file: str) -> tiktoken.Encoding:
    """The encoder of a rank file: lines of a base-64 token and its rank."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def resync(text: str, start: int, end: int) -> int:
    """First place in text[start:end] where chunks can be stitched, or -1."""
    seam = re.compile(SEAM).search(text, start, end)
    return seam.start() + 1 if seam else -1


def own_piece(text: str, first: bool, last: bool, chunk: int, overlap: int) -> str:
    """The part of an overlapping chunk that it encodes itself."""
    start = 0 if first else resync(text, 0, overlap)
    end = len(text) if last else resync(text, chunk, chunk + overlap)
    return text[start:end]


def chunks(docs: DataFrame, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Rows doc_id, digest, parts, part, text: each document whole, or as overlapping chunks.

    A document without a place to stitch in one of its overlaps stays whole. The
    digest tells apart long texts that share a doc_id; short texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor((F.length("text") - 1) / chunk).cast("int")))
    stitched = F.forall(starts, lambda i: F.substring("text", i * chunk + 1, F.lit(overlap)).rlike(SEAM))
    long = F.length("text") > chunk + overlap
    docs = docs.select("doc_id", text.alias("text")).withColumn("digest", F.when(long, F.sha2("text", 256)))
    parts = F.when(long & stitched, F.floor((F.length("text") - 1) / chunk).cast("int") + 1)
    return docs.withColumn("parts", F.coalesce(parts, F.lit(1))).select(
        "doc_id",
        "digest",
        "parts",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        "text",
    ).withColumn(
        "text",
        F.when(F.col("parts") == 1, F.col("text")).otherwise(F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + overlap))),
    )


def _texts(batch: pa.RecordBatch, chunk: int, overlap: int) -> Iterator[str]:
    for text, part, parts in zip(batch["text"], batch["part"], batch["parts"], strict=True):
        part, parts = part.as_py(), parts.as_py()
        yield text.as_py() if parts == 1 else own_piece(text.as_py(), part == 0, part == parts - 1, chunk, overlap)


def encode(docs: DataFrame, rank_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every document: rows doc_id, part, parts, ids, a document's parts in order.

    Null and empty texts have no ids. Repeated rows are encoded each time.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        for batch in batches:
            ids = [bpe.encode_ordinary(text) for text in _texts(batch, chunk, overlap)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["parts"], pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "part", "parts", "ids"],
            )

    return chunks(docs, chunk, overlap).mapInArrow(run, "doc_id long, part int, parts int, ids array<int>")


def decode(tokens: DataFrame, rank_file: str) -> DataFrame:
    """The UTF-8 bytes of each row of ``tokens`` (doc_id, part, ids)."""
    ship_package(tokens.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        for batch in batches:
            texts = [bpe.decode_bytes(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(texts, pa.binary())], ["doc_id", "part", "bytes"])

    return tokens.select("doc_id", "part", "ids").mapInArrow(run, "doc_id long, part int, bytes binary")


def round_trip(docs: DataFrame, rank_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Encode and decode every document in one pass and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes). Only the parts of documents cut
    into chunks are moved; all other documents are finished where they are read. A repeated row
    is returned each time it occurs.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(rank_file)
        names = [str(i) for i in range(bpe.n_vocab)]
        for batch in batches:
            counts, joined, decoded = [], [], []
            for text, parts in zip(_texts(batch, chunk, overlap), batch["parts"].to_pylist(), strict=True):
                ids = bpe.encode_ordinary(text)
                listed, content = ",".join([names[i] for i in ids]).encode(), bpe.decode_bytes(ids)
                if parts == 1:
                    listed, content = hashlib.sha256(listed).digest(), hashlib.sha256(content).digest()
                counts.append(len(ids))
                joined.append(listed)
                decoded.append(content)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], batch["parts"], batch["part"], pa.array(counts, pa.int64()), pa.array(joined, pa.binary()), pa.array(decoded, pa.binary())],
                ["doc_id", "digest", "parts", "part", "n_tokens", "ids", "bytes"],
            )

    def encoded(rows: DataFrame) -> DataFrame:
        return chunks(rows, chunk, overlap).mapInArrow(run, "doc_id long, digest string, parts int, part int, n_tokens long, ids binary, bytes binary")

    def hexed(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    size = F.coalesce(F.length("text"), F.lit(0))
    # A long document may still have come back whole, as one part that is a digest.
    short = encoded(docs.filter(size <= chunk + overlap)).select(
        "doc_id", "n_tokens", hexed(F.col("ids")).alias("ids_sha256"), hexed(F.col("bytes")).alias("decoded_sha256")
    )
    # Equal rows give equal parts, which the set holds once; their number says how often to return the row.
    parts = F.array_sort(F.collect_set(F.struct("part", "ids", "bytes", "n_tokens"))).alias("p")
    long = encoded(docs.filter(size > chunk + overlap)).groupBy("doc_id", "digest").agg(parts, (F.count("*") / F.first("parts")).cast("int").alias("copies"))
    long = long.withColumn("n_tokens", F.aggregate("p", F.lit(0).cast("long"), lambda done, x: done + x.n_tokens))
    long = long.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    whole = F.size("p") == 1
    listed = F.array_join(F.transform(F.filter("p", lambda x: x.n_tokens > 0), lambda x: x.ids.cast("string")), ",")
    content = F.aggregate("p", F.lit(b""), lambda done, x: F.concat(done, x.bytes))
    return short.union(
        long.select(
            "doc_id",
            "n_tokens",
            F.when(whole, hexed(F.col("p")[0].ids)).otherwise(F.sha2(listed, 256)),
            F.when(whole, hexed(F.col("p")[0].bytes)).otherwise(F.sha2(content, 256)),
        )
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(read_table(spark, root, "documents"), default_rank_file())

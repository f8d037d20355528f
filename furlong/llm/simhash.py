"""Near copies by SimHash: 64-bit fingerprints of texts, linked when they differ in few bits.

Two fingerprints that differ in at most ``RADIUS`` bits agree on at least one of
``RADIUS + 1`` blocks of bits, so only fingerprints that share a block meet. A block
value shared by too many of them is divided again by the bits outside it, as often as
needed, which loses no pair. Within a bucket distances are bit-sliced: each of the 64
bits is stored as a plane over all rows, and 64 distances at a time are counted plane
by plane in carry-save counters until all of them exceed the radius.

Equal fingerprints are one node whatever their number, and a bucket reports at most one
link a row, so large groups of copies cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.components import components
from furlong.llm.tables import broadcast_if_small, save
from furlong.session import read_table, ship_package

#: Differing bits that still link two fingerprints: what counters of two bits can hold.
RADIUS = 3
WORDS = 3
SEED = 42
#: Distinct fingerprints that may share a bucket before it is divided by further bits.
BUCKET_ROWS = 4096
#: Fingerprints compared in one go, and shingles hashed in one go.
BATCH_ROWS = 65_536
ALL = np.uint64(2**64 - 1)

_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def fingerprint(text: str | None, size: int = WORDS) -> int:
    """Bits that are set in over half of the XXH64 values of the text's shingles, repeats included.

    Words lie between white space, with A-Z lower-cased. A text of fewer than ``size`` words is
    one shingle; one without words, or null, has the fingerprint 0.
    """
    data = np.frombuffer((text or "").encode().translate(_FOLD), np.uint8)
    blank = data == 32
    data = data[~(blank & np.append(True, blank[:-1]))] if len(data) else data  # single spaces, none in front
    data = data[:-1] if len(data) and data[-1] == 32 else data
    if not len(data):
        return 0
    spaces, joined = np.flatnonzero(data == 32), data.tobytes()
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    size = min(size, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), BATCH_ROWS):
        spans = zip(starts[at : at + BATCH_ROWS].tolist(), ends[at : at + BATCH_ROWS].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def _blocks(fixed: int) -> list[int]:
    """Masks that extend ``fixed`` by one of RADIUS + 1 blocks of the other bits, dealt in turn."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    return [fixed | sum(1 << bit for bit in free[k :: RADIUS + 1]) for k in range(RADIUS + 1)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _buckets(nodes: DataFrame, most: int) -> DataFrame:
    """key, print, node: every fingerprint once per block of bits, in buckets of at most ``most`` rows."""
    masks, done = [0], None
    rows = nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        # The masks depend on the radius alone: 4 at first, and 4 for each one whose buckets are divided again.
        deeper = {mask: _blocks(mask) for mask in masks}
        pairs = [(_signed(mask), _signed(more)) for mask, found in deeper.items() for more in found]
        table = nodes.sparkSession.createDataFrame(pairs, "mask long, more long")
        rows = rows.drop("key").join(F.broadcast(table), "mask").drop("mask").withColumnRenamed("more", "mask")
        key = F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask")))
        rows = save(rows.withColumn("key", key), "fingerprint_buckets")
        full = save(rows.groupBy("key", "mask").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most), "full_buckets")
        masks = [r["mask"] % 2**64 for r in full.select("mask").distinct().collect() if r["mask"] != -1]
        full = broadcast_if_small(full.filter("mask <> -1").select("key"))
        ready = rows.join(full, "key", "left_anti") if masks else rows
        done = ready if done is None else done.unionByName(ready)
        if not masks:
            return done.select("key", "print", "node")
        rows = rows.join(full, "key", "left_semi")


def close_pairs(prints: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of the pairs that share a key and differ in at most RADIUS bits.

    Rows lie by falling bucket size; step s compares every row with the one s places on, for all rows at once.
    """
    _, bucket, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort((bucket, -sizes[bucket]))
    size = sizes[bucket[order]]
    first = np.append(True, bucket[order][1:] != bucket[order][:-1]) if len(order) else np.zeros(0, bool)
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    after = size - 1 - place  # rows of the same bucket that follow
    widest = int(sizes.max(initial=1))
    room = (-len(order) % 64) + 64 * (widest // 64 + 2)
    bits = np.unpackbits(prints[order].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(np.pad(bits, ((0, room), (0, 0))).T), axis=1, bitorder="little").view("<u8")
    for step in range(1, widest):
        rows = int(np.searchsorted(-size, -step))  # rows in buckets of more than ``step`` rows
        valid = np.packbits(np.pad(after[:rows] >= step, (0, -rows % 64)), bitorder="little").view("<u8")
        words = np.flatnonzero(valid)
        over = ~valid[words]
        ones, twos = np.zeros_like(over), np.zeros_like(over)
        skip, shift = divmod(step, 64)
        for number, plane in enumerate(planes):
            other = plane[words + skip] >> np.uint64(shift)
            if shift:
                other |= plane[words + skip + 1] << np.uint64(64 - shift)
            carry = plane[words] ^ other
            ones, carry = ones ^ carry, ones & carry
            twos, carry = twos ^ carry, twos & carry
            over |= carry
            if number % 8 == 7:
                left = np.flatnonzero(over != ALL)
                words, over, ones, twos = words[left], over[left], ones[left], twos[left]
                if not len(words):
                    break
        if len(words):
            near = np.unpackbits((~over).view(np.uint8), bitorder="little")
            at = (words[:, None] * 64 + np.arange(64)).ravel()[near == 1]
            yield order[at], order[at + step]


def _links(buckets: DataFrame) -> DataFrame:
    """a, b: for each bucket, links that connect all nodes which pairs within the radius connect."""
    def compare(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        label = np.arange(len(keys))
        for a, b in close_pairs(prints.view(np.uint64), keys):
            while len(a):
                a, b = label[a], label[b]
                apart = a != b
                a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
                np.minimum.at(label, a, b)
                while (label[label] != label).any():
                    label = label[label]
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(i).to_numpy() for i in range(3)]
            held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            if len(held[0]) >= BATCH_ROWS:
                cut = int(np.searchsorted(held[0], held[0][-1]))  # the last bucket may go on
                yield compare(*[column[:cut] for column in held])
                held = [column[cut:] for column in held]
        yield compare(*held)

    dealt = buckets.repartition("key").sortWithinPartitions("key").select("key", "print", "node")
    return dealt.mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id that links of at most RADIUS differing bits reach, itself
    included. Repeated rows keep their number. A row without doc_id takes the component of equal
    fingerprints, or null, and links no others. Other columns are ignored; an empty table gives no rows.
    """
    prints = save(_fingerprints(docs), "fingerprints")
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n"))
    groups = save(groups, "distinct_fingerprints")
    links = _links(_buckets(groups.filter("node is not null").select("print", "node"), bucket_rows))
    joined = groups.join(components(links), "node", "left")
    shared = joined.filter("n > 1 or component is not null").select("print", F.coalesce("component", "node").alias("component"))
    found = prints.join(broadcast_if_small(save(shared, "fingerprint_components")), "print", "left")
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy component of every document."""
    return near_copies(read_table(spark, root, "documents"))

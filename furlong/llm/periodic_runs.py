"""Periodic runs: stretches of a text that repeat with some period, counted in words.

Short periods are read off directly. Longer ones are found by string synchronising sets:
for each power of two ``t``, positions are chosen by the smallest hash of ``t`` words near
them. The choice depends on ``2 t`` words of context only, so both halves of a repetition
with a period of 3 to 6 times ``t`` have chosen positions at equal places, and pairs of
equal contexts at such a distance propose its period. Regions that repeat every ``t / 3``
words or less are left out of the choice, as they would flood it; repetitions made of two
such regions are proposed from the places where the regions meet. Each proposal is
extended as far as it holds.

The texts of a slice are searched together, some passes over arrays for each power of two.
A text is kept whole in one task and takes about 250 bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.words import SLICE_BYTES, WHITE_SPACE, byte_slices, mix, split_words
from furlong.session import ship_package

LEAST_WORDS = 12
#: Periods below this are compared directly.
DIRECT = 12
_NEVER = np.uint64(2**64 - 1)
_SAME = np.arange(256, dtype=np.uint8)
_SPACED = np.where(WHITE_SPACE, 32, _SAME).astype(np.uint8)
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # start, end, period


class Spans:
    """Names of all stretches of 1, 2, 4, ... words, to compare any two stretches quickly."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 ** len(self.names) <= longest:
            last, half = self.names[-1], 2 ** (len(self.names) - 1)
            self.names.append(mix(last[:-half] * _FIRST + mix(last[half:] ^ _SECOND)))

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and from ``b`` on, ``a`` being smaller."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            there = np.minimum(b + found, len(names) - 1)
            found += ((b + found < len(names)) & (names[np.minimum(a + found, len(names) - 1)] == names[there])) << level
        return found

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal just before ``a`` and just before ``b``."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, at = self.names[level], a - found - 2**level
            same = names[np.clip(at, 0, len(names) - 1)] == names[np.clip(b - found - 2**level, 0, len(names) - 1)]
            found += ((at >= 0) & same) << level
        return found


def _direct(words: np.ndarray, period: int) -> Runs:
    same = np.concatenate(([False], words[:-period] == words[period:], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    long = ends - starts >= 2 * period
    return starts[long], ends[long], np.full(long.sum(), period)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width``."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _synchronised(spans: Spans, scale: int, size: int, calm: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of chosen positions with equal context, as (position, distance of 3 to 6 times the scale)."""
    level = scale.bit_length() - 1
    names = spans.names[level][: size - scale + 1].copy()
    starts, ends, _ = calm
    depth = np.zeros(len(names) + 1, np.int32)
    inside = (ends - starts >= scale) & (ends - scale < len(names))
    np.add.at(depth, starts[inside], 1)
    np.add.at(depth, ends[inside] - scale + 1, -1)
    names[np.cumsum(depth[:-1]) > 0] = _NEVER
    least = _least(names, scale + 1)
    chosen = np.flatnonzero((least != _NEVER) & ((least == names[: len(least)]) | (least == names[scale:])))
    context = spans.names[level + 1][chosen]
    order = np.lexsort((chosen, context))
    at, context = chosen[order], context[order]
    found, rows = [], np.arange(len(at))
    for step in range(1, len(at)):
        rows = rows[rows + step < len(at)]
        rows = rows[(context[rows] == context[rows + step]) & (at[rows + step] - at[rows] < 6 * scale)]
        if not len(rows):
            break
        far = rows[at[rows + step] - at[rows] >= 3 * scale]
        found.append((at[far], at[far + step] - at[far]))
    return tuple(np.concatenate([pair[i] for pair in found] or [np.zeros(0, np.int64)]) for i in range(2))


def _meetings(scale: int, calm: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Where two long regions of one short period meet: every distance of 3 to 6 times the scale."""
    long = calm[1] - calm[0] >= 3 * scale
    starts, ends, periods = (column[long] for column in calm)
    order = np.lexsort((starts, periods))
    starts, ends, periods = starts[order], ends[order], periods[order]
    meet = np.flatnonzero((periods[:-1] == periods[1:]) & (starts[1:] <= ends[:-1]))
    distance = np.tile(np.arange(3 * scale, 6 * scale), len(meet))
    at = np.repeat(starts[meet + 1], 3 * scale) - distance
    held = at >= np.repeat(starts[meet], 3 * scale)
    return at[held], distance[held]


def _smallest(runs: list[Runs]) -> Runs:
    """Each stretch once, with its smallest period."""
    starts, ends, periods = (np.concatenate([r[i] for r in runs]) for i in range(3))
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = np.append(True, (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1]))[: len(starts)]
    return starts[new], ends[new], periods[new]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> Runs:
    """All maximal repetitions (start, end, smallest period) of two periods or more.

    ``words`` holds the words of several texts, longest text first, each followed by a value that
    occurs once; ``sizes`` are their lengths with it.
    """
    ends = np.cumsum(sizes)
    found = _smallest([_direct(words, p) for p in range(1, min(DIRECT, len(words)))] or [(np.zeros(0, np.int64),) * 3])
    scale = DIRECT // 3
    spans = Spans(words, int(sizes.max(initial=1)))
    while len(long := ends[sizes > 6 * scale]):
        size = int(long[-1])  # only texts of two such periods matter
        small = 3 * found[2] <= scale
        calm = tuple(column[small & (found[1] <= size)] for column in found)
        pairs = [_synchronised(spans, scale, size, calm), _meetings(scale, calm)]
        at, period = (np.concatenate([pair[i] for pair in pairs]) for i in range(2))
        starts = at - spans.behind(at, at + period)
        stops = at + period + spans.ahead(at, at + period)
        twice = stops - starts >= 2 * period
        found = _smallest([found, (starts[twice], stops[twice], period[twice])])
        scale *= 2
    return found


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes, starts and ends of all words, and each row's first word; long texts are hashed in pieces."""
    blank, parts, first = np.flatnonzero(WHITE_SPACE[data]) if len(data) > 2 * SLICE_BYTES else [], [], 0
    while first < len(data) or not parts:
        last = len(data)
        if last - first > 2 * SLICE_BYTES:
            cut = int(np.searchsorted(blank, first + SLICE_BYTES))
            last = int(blank[cut]) if cut < len(blank) else last
        inner = offsets[(offsets > first) & (offsets < last)] - first
        piece = split_words(data[first:last], np.concatenate(([0], inner, [last - first])), _SAME)
        parts.append((piece.hashes, piece.starts + first, piece.ends + first))
        first = max(last, first + 1)
    hashes, starts, ends = (np.concatenate([part[i] for part in parts]) for i in range(3))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def _search(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, list[dict], bytes]]:
    """For each row its number of words, its runs and the text without repetitions."""
    hashes, starts, ends, rows = _words(data, offsets)
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    after = np.cumsum(sizes[order] + 1)
    begin = np.empty(len(sizes), np.int64)
    begin[order] = after - sizes[order] - 1
    joined = mix(np.arange(len(hashes) + len(sizes), dtype=np.uint64) + np.uint64(2**40))  # unlike values between texts
    at = np.repeat(begin - rows[:-1], sizes) + np.arange(len(hashes))
    joined[at] = hashes
    run_start, run_end, period = find_runs(joined, sizes[order] + 1)
    long = run_end - run_start >= LEAST_WORDS
    run_start, run_end, period = run_start[long], run_end[long], period[long]
    change = np.zeros(len(joined) + 1, np.int64)
    np.add.at(change, run_start + period, 1)
    np.add.at(change, run_end, -1)
    kept = np.cumsum(change)[at] == 0
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts[kept]] += 1
    edges[ends[kept] + 1] -= 1  # with the white space that follows
    copied = np.cumsum(edges[:-2], dtype=np.int8) > 0
    spaced = _SPACED[data]
    first = np.searchsorted(run_start, begin)
    last = np.searchsorted(run_start, begin + sizes)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        span = slice(first[row], last[row])
        found = zip((run_start[span] - begin[row]).tolist(), (run_end - run_start)[span].tolist(), period[span].tolist(), strict=True)
        runs = [{"start": s, "length": n, "period": p} for s, n, p in sorted(found, key=lambda run: (run[0], run[2]))]
        yield int(sizes[row]), runs, spaced[a:b][copied[a:b]].tobytes().rstrip(b" ")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row of ``docs`` (doc_id, text, ...).

    ``runs`` lists every maximal stretch of at least 12 words and two periods, with its smallest
    period, by start and period. ``collapsed`` is the text with single spaces and without the words
    that a run repeats after its first period. A null or empty text has no words. Repeated rows
    keep their number, other columns are ignored, and an empty table gives no rows.
    """
    run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column("text")):
                words, runs, texts = zip(*_search(data, offsets), strict=True)
                ids = batch.column("doc_id").slice(first, len(words))
                columns = [ids, pa.array(words, pa.int64()), pa.array(runs, run), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periodic_runs``: its longest run (the first on a tie) and digests of all runs and of the collapsed text."""
    key = F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p")))
    best = found.withColumn("best", F.array_min(key))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(line, "\n"), F.lit("\n"))).otherwise("")
    length = -F.col("best.l")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.s").alias("start"), length.alias("length"),
        F.col("best.p").alias("period"), F.expr("-best.l * 1000 div best.p").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

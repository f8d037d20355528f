"""Document likelihood under a log-bilinear neural language model.

The model predicts the next token from embeddings of the two tokens before it.
Every word above a count threshold has embeddings of its own; rarer words share
a unit by their ending and are drawn from it in proportion to their counts. The
threshold grows with the square root of the corpus, so the vocabulary does too.
Probabilities are normalised in two steps, over classes of units and over the
units of a class, so a token costs the root of the vocabulary and all
probabilities sum to one. Each task fits the embeddings by noise-contrastive
estimation over its own training documents; the fits are averaged, each row
weighted by how often its task saw the unit, so scores vary a little with how
the documents are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import save
from furlong.llm.words import LOWER, byte_slices, mix, split_words
from furlong.session import read_table, ship_package

#: A word has embeddings of its own from this many times the root of the number of training tokens.
OWN_UNIT = 0.2
#: Units shared by rarer words, by word ending.
ENDINGS = 96
WIDTH = 24
#: Most frequent words whose counts every task holds, besides those with a unit; other counts are joined.
KNOWN_WORDS = 1 << 18
#: Noise samples expected for each true token.
NOISE = 32
BATCH = 16_384
STEP = 0.1
#: The end of a text, a token like any word.
END = np.uint64(1)


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes and endings of consecutive texts, and where each text starts."""
    words = split_words(data, offsets)
    last = LOWER[data[words.ends - 1]].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, LOWER[data[words.ends - 2]], 0).astype(np.uint64)
    endings = (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)
    at = words.rows[1:]
    return np.insert(words.hashes, at, END), np.insert(endings, at, 0), words.rows + np.arange(len(words.rows))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Counts of all tokens of ``texts`` (text): token (as a signed hash), ending, n."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_tokens(data, offsets)[:2] for _, data, offsets in byte_slices(batch["text"])]
            if parts:
                tokens, first, n = np.unique(np.concatenate([t for t, _ in parts]), return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in parts])[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], ["token", "ending", "n"]
                )

    counted = texts.select("text").mapInArrow(run, "token long, ending int, n long")
    return counted.groupBy("token", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Sorted hashes of the known words, their counts and units (-1: shared), and each ending's shared unit."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shared: np.ndarray

    def find(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit and count of each token; the count is -1 for words not held here."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        held = self.tokens[at] == tokens
        return np.where(held & (self.units[at] >= 0), self.units[at], self.shared[endings]), np.where(held, self.counts[at], -1)

    def with_units(self) -> Vocabulary:
        """Only the words that have a unit of their own: the same units, found faster."""
        own = self.units >= 0
        return Vocabulary(self.tokens[own], self.counts[own], self.units[own], self.shared)


def known_words(counts: DataFrame, own: Column) -> Vocabulary:
    """The tokens of ``counts`` with a unit of their own and the most frequent others, KNOWN_WORDS at most.

    Units are numbered by ending, so the units of a class resemble one another.
    """
    size = F.floor(8 * F.log2("n")).alias("size")
    sizes = counts.groupBy(size).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()  # at most 512 rows
    held, least = 0, 0
    for row in sizes:
        held, least = held + row.words, row.size
        if held > KNOWN_WORDS:
            least += 1
            break
    rows = counts.filter((size >= least) | own).select("token", "ending", "n", own.alias("own")).toArrow()
    tokens, endings, n, own_unit = (rows[c].to_numpy() for c in ("token", "ending", "n", "own"))
    own_unit = own_unit.astype(bool)
    # Words with a unit by ending, count and hash, each ending's shared unit last.
    keys = np.concatenate([endings[own_unit], np.arange(ENDINGS)]), np.append(-n[own_unit], np.ones(ENDINGS, np.int64)), np.append(tokens[own_unit], np.zeros(ENDINGS, np.int64))
    number = np.empty(len(keys[0]), np.int64)
    number[np.lexsort(keys[::-1])] = np.arange(len(number))
    units = np.full(len(tokens) + 1, -1)
    units[:-1][own_unit] = number[:-ENDINGS]
    tokens = np.append(tokens.view(np.uint64), np.uint64(0))
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], np.append(n, -1)[order], units[order], number[-ENDINGS:])


def log_sums(scores: np.ndarray) -> np.ndarray:
    """Natural logarithm of the sum of exponentials of each row; ``scores`` is overwritten."""
    most = scores.max(axis=1)
    scores -= most[:, None]
    return np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32)) + most


@dataclass
class LogBilinear:
    """Embeddings of units at the two context places, and of units and classes as targets, their biases last.

    A class is a run of ``size`` consecutive units.
    """

    near: np.ndarray
    far: np.ndarray
    target: np.ndarray
    group: np.ndarray
    size: int

    @classmethod
    def start(cls, noise: np.ndarray) -> LogBilinear:
        """Small random embeddings; ``noise`` holds the share of each unit."""
        units, size = len(noise), int(np.ceil(np.sqrt(len(noise))))
        groups = np.add.reduceat(noise, np.arange(0, units, size))
        draw = np.random.default_rng(5)
        near, far, target, group = (draw.normal(0, 0.1, (rows, WIDTH)).astype(np.float32) for rows in (units, units, units, len(groups)))
        within = noise / np.repeat(groups, size)[:units]
        biased = [np.column_stack([table, np.log(share)]).astype(np.float32) for table, share in ((target, within), (group, groups))]
        return cls(near, far, *biased, size)

    def context(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The sum of both places' embeddings, and a one for the bias."""
        context = np.ones((len(near), WIDTH + 1), np.float32)
        np.add(self.near.take(near, axis=0), self.far.take(far, axis=0), out=context[:, :WIDTH])
        return context

    def class_sums(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Logarithm of the summed exponentials of all class scores, each taken once for a unit at a place."""
        parts, total = [], self.group[:, WIDTH]
        for table, units in ((self.near, near), (self.far, far)):
            met = np.bincount(units, minlength=len(table)) > 0
            at = (np.cumsum(met) - 1)[units]
            scores = table[met] @ self.group[:, :WIDTH].T + total
            most, total = scores.max(axis=1), np.float32(0)
            parts.append((np.exp(scores - most[:, None]).take(at, axis=0), most[at]))
        return np.log(np.einsum("ij,ij->i", parts[0][0], parts[1][0])) + parts[0][1] + parts[1][1]

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, following: np.ndarray) -> np.ndarray:
        """log10 P(following | far, near) of units: the class's probability times the unit's within it."""
        groups = following // self.size
        order = np.argsort(groups, kind="stable")
        context, following, groups = self.context(far[order], near[order]), following[order], groups[order]
        result = np.einsum("ij,ij->i", context, self.group[groups] + self.target[following]) - self.class_sums(far[order], near[order])
        bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            first = groups[low] * self.size
            result[low:high] -= log_sums(context[low:high] @ self.target[first : first + self.size].T)
        back = np.empty(len(order))
        back[order] = result / np.log(10)
        return back


def climb(table: np.ndarray, squares: np.ndarray, rows: np.ndarray | slice, slopes: np.ndarray) -> None:
    """Move different rows of ``table`` along their slopes, in steps that shrink with past slopes."""
    squares[rows] += slopes * slopes
    table[rows] += STEP * slopes / np.sqrt(squares[rows])


def summed(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of each one's slopes."""
    order = np.argsort(rows)
    rows = rows.take(order)
    firsts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[firsts], np.add.reduceat(slopes.take(order, axis=0), firsts)


def contrast(context: np.ndarray, table: np.ndarray, truth: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """How far each context should pull each row of ``table``: towards its true row, away from expected noise.

    ``noise`` holds how many noise samples of each row come with every true one.
    """
    real = context @ table.T
    real -= np.log(noise)
    real *= np.float32(0.5)
    np.tanh(real, out=real)
    real += 1
    real *= np.float32(0.5)  # the logistic function of the margin over noise
    at = np.arange(len(truth))
    towards = 1 - real[at, truth]
    real *= -noise
    real[at, truth] += towards
    return real


def fit(model: LogBilinear, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], noise: np.ndarray) -> np.ndarray:
    """Fit ``model`` in place to (far, near, next) units, telling them from noise; returns how often each unit was next.

    A class is told from all classes, and a unit from all units of its class.
    """
    seen, starts = np.zeros(len(noise), np.int64), np.arange(0, len(noise), model.size)
    shares = np.add.reduceat(noise, starts)
    within = (NOISE * noise / np.repeat(shares, model.size)[: len(noise)]).astype(np.float32)
    between = (NOISE * shares).astype(np.float32)
    squares = [np.ones_like(table) for table in (model.near, model.far, model.target, model.group)]
    for far, near, following in batches:
        seen += np.bincount(following, minlength=len(seen))
        order = np.argsort(following)
        far, near, following = far[order], near[order], following[order]
        context, groups = model.context(far, near), following // model.size
        pull = contrast(context, model.group, groups, between)
        to_context = pull @ model.group
        climb(model.group, squares[3], slice(None), pull.T @ context)
        bounds = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            first = groups[low] * model.size
            units = slice(first, first + model.size)
            pull = contrast(context[low:high], model.target[units], following[low:high] - first, within[units])
            to_context[low:high] += pull @ model.target[units]
            climb(model.target, squares[2], units, pull.T @ context[low:high])
        climb(model.near, squares[0], *summed(near, to_context[:, :WIDTH]))
        climb(model.far, squares[1], *summed(far, to_context[:, :WIDTH]))
    return seen


def train(texts: DataFrame, words: Broadcast, noise: np.ndarray) -> LogBilinear:
    """Fit the model to ``texts`` (text) in parallel; ``noise`` holds the share of each unit."""
    ship_package(texts.sparkSession)
    names = [f"p{i}" for i in range(3 * WIDTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = words.value.with_units()

        def examples() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for _, data, offsets in byte_slices(batch["text"]):
                    tokens, endings, starts = text_tokens(data, offsets)
                    following, _ = own.find(tokens, endings)
                    far, near = context_units(following, starts, own)
                    for at in range(0, len(tokens), BATCH):
                        yield far[at : at + BATCH], near[at : at + BATCH], following[at : at + BATCH]

        model = LogBilinear.start(noise)
        seen = fit(model, examples(), noise)
        groups = np.add.reduceat(seen, np.arange(0, len(seen), model.size))
        rows = np.concatenate([np.hstack([model.near, model.far, model.target]), np.pad(model.group, ((0, 0), (2 * WIDTH, 0)))])
        seen = np.concatenate([seen, groups])
        met = np.flatnonzero(seen)
        values = rows[met] * seen[met, None].astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(seen[met]), *(pa.array(column) for column in values.T.copy())], ["row", "seen", *names])

    fits = texts.select("text").mapInArrow(run, "row long, seen long, " + ", ".join(f"{name} double" for name in names))
    means = fits.groupBy("row").agg(*((F.sum(name) / F.sum("seen")).cast("float").alias(name) for name in names)).toArrow()  # a row for each unit and class
    model, at = LogBilinear.start(noise), means["row"].to_numpy()
    values = np.column_stack([means[name].to_numpy() for name in names])
    units = at < len(noise)
    for table, first in ((model.near, 0), (model.far, WIDTH), (model.target, 2 * WIDTH)):
        table[at[units]] = values[units, first : first + table.shape[1]]
    model.group[at[~units] - len(noise)] = values[~units, 2 * WIDTH :]
    return model


def context_units(units: np.ndarray, starts: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Units two and one places before each token; before a text stand two ends."""
    end = words.find(np.array([END]), np.array([0]))[0][0]
    near = np.roll(units, 1)
    near[starts[:-1]] = end
    far = np.roll(near, 1)
    far[starts[:-1]] = end
    return far, near


def score_texts(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """log10 probability of each text of ``docs`` (doc_id, text) by a model of ``learn_from`` (text).

    A null text is empty: its only token is its end. Returns doc_id, n_tokens,
    n_known (tokens that occur in the training texts), train_tokens, base_score
    (add-half unigrams) and score (the model). Rows that repeat a doc_id are
    added up. Without training texts every token is unknown and equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = save(count_tokens(learn_from), "token_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = (F.col("n") >= OWN_UNIT * total**0.5) | (F.col("token") == int(END))
    known = known_words(counts, own)
    words = spark.sparkContext.broadcast(known)

    # Mass of each shared unit: its words' counts, and a half for each and for unknown ones.
    shared = {r.ending: r.mass for r in counts.filter(~own).groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect()}
    has_unit = known.units >= 0
    mass = np.zeros(has_unit.sum() + ENDINGS)
    mass[known.units[has_unit]] = known.counts[has_unit]
    mass[known.shared] = [shared.get(ending, 0.0) + 0.5 for ending in range(ENDINGS)]
    noise = mass / mass.sum()
    parameters = spark.sparkContext.broadcast((train(learn_from, words, noise), np.log10(mass)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_mass = parameters.value
        is_shared = np.isin(np.arange(len(log_mass)), words.value.shared)
        for batch in batches:
            for first, data, offsets in byte_slices(batch["text"]):
                tokens, endings, starts = text_tokens(data, offsets)
                units, n = words.value.find(tokens, endings)
                far, near = context_units(units, starts, words.value)
                weight = np.where(n > 0, np.log10(np.maximum(n, 0) + 0.5), 0.0)
                blocks = [slice(at, at + 4 * BATCH) for at in range(0, len(units), 4 * BATCH)]
                chosen = np.concatenate([model.log_probabilities(far[b], near[b], units[b]) for b in blocks])
                chosen += np.where(is_shared[units], weight - log_mass[units], 0.0)
                sums = [np.add.reduceat(x, starts[:-1]) for x in (weight, chosen, (n > 0).astype(np.int64))]
                other = np.flatnonzero(n < 0)
                rare = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(other, starts), pa.int32()), pa.array(tokens[other].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(starts) - 1), pa.array(np.diff(starts), pa.int64()), pa.array(sums[2]), pa.array(sums[0]), pa.array(sums[1]), rare],
                    ["doc_id", "n_tokens", "n_known", "weight", "score", "rare"],
                )

    schema = "doc_id long, n_tokens long, n_known long, weight double, score double, rare array<long>"
    partial = save(docs.select("doc_id", "text").mapInArrow(run, schema), "text_scores")
    rare = partial.select("doc_id", F.explode("rare").alias("token")).join(counts.select("token", "n"), "token", "left")
    weight = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = rare.groupBy("doc_id").agg(F.sum(weight).alias("rare_weight"), F.count("n").alias("rare_known"))
    scored = partial.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "weight", "score")))
    extra = F.coalesce("rare_weight", F.lit(0.0))
    per_token = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("weight") + extra - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + extra).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document; one in five, chosen by a checksum of its id, is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

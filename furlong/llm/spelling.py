"""Groups spelling variants: words that differ in one letter and are rare beside the usual form.

All frequent-enough words are put in two tries, one read forwards and one backwards, whose
nodes are numbered. A pair (node of the letters before a place, node of those after it) then
stands for a word with one letter left out, or for a whole word cut at that place. Words that
share a pair are exactly one letter apart, and no others are.

Such a group holds one word for each letter that can stand at the place and at most one that
has none there, so its size is bounded by the alphabet. Each word gets its neighbours' number
and the most frequent one from every group, so pairs of words are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import broadcast_if_small, save
from furlong.session import ship_package

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as a variant its usual form must be.
RATIO = 10
#: Letters that decide the task of a word; nodes up to this depth are numbered by their letters (below U+0100).
SHARED_DEPTH = 6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LETTERS = "[a-zÀ-ÿ]+"

_CUT, _LEFT_OUT, _LEFT_OUT_AGAIN = 0, 1, 2  # a whole word; one letter less; the same, but equal to the letter before


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n: runs of letters up to U+00FF with A-Z lower-cased, long and frequent enough to compare."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_LETTERS), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).filter(F.char_length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_COUNT)


class _Trie:
    """Numbers the trie nodes on the way to each word, given the words of one task in order."""

    def __init__(self, task: int):
        self.next, self.last, self.path = (1 << 62) + (task << 40), "", [0]

    def nodes(self, word: str) -> list[int]:
        """A number for every prefix of ``word``, the empty one first."""
        same, most = 0, min(len(word), len(self.last))
        while same < most and word[same] == self.last[same]:
            same += 1
        path = self.path[: same + 1]
        for depth in range(same, len(word)):
            if depth < SHARED_DEPTH:
                path.append(path[-1] << 8 | ord(word[depth]))
            else:
                path.append(self.next)
                self.next += 1
        self.last, self.path = word, path
        return path


def _with_prefixes(words: DataFrame) -> DataFrame:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie(TaskContext.get().partitionId())
        for batch in batches:
            nodes = [trie.nodes(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int64()))], ["word", "n", "before"])

    dealt = words.select("word", "n").repartition(F.substring("word", 1, SHARED_DEPTH)).sortWithinPartitions("word")
    return dealt.mapInArrow(number, "word string, n long, before array<long>")


def _places(words: DataFrame) -> DataFrame:
    """before, after, kind, n, word: every place of every word, once with and once without its letter."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie(TaskContext.get().partitionId())
        for batch in batches:
            before, after, kinds, at = [], [], [], []
            for row, (word, left) in enumerate(zip(batch.column("word").to_pylist(), batch.column("before").to_pylist(), strict=True)):
                right = trie.nodes(word[::-1])[::-1]
                size = len(word)
                before += left + left[:-1]
                after += right + right[1:]
                kinds += [_CUT] * (size + 1) + [_LEFT_OUT]
                kinds += [_LEFT_OUT_AGAIN if a == b else _LEFT_OUT for a, b in zip(word, word[1:])]
                at += [row] * (2 * size + 1)
            found = batch.select(["n", "word"]).take(pa.array(at, pa.int32()))
            places = [pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(kinds, pa.int8())]
            yield pa.RecordBatch.from_arrays([*places, *found.columns], ["before", "after", "kind", "n", "word"])

    dealt = words.repartition(F.expr(f"right(word, {SHARED_DEPTH})")).sortWithinPartitions(F.reverse("word"))
    return dealt.mapInArrow(cut, "before long, after long, kind byte, n long, word string")


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (-n, word): how many words are one letter away, and the most frequent of them."""
    rank = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    groups = _places(save(_with_prefixes(words), "word_prefixes")).groupBy("before", "after").agg(
        F.collect_list(F.struct("kind", rank.alias("rank"))).alias("all")
    ).filter((F.size("all") > 1) & F.exists("all", lambda w: w["kind"] != _CUT))
    ranks = F.array_sort(F.transform(F.filter("all", lambda w: w["kind"] != _CUT), lambda w: w["rank"]))
    whole = F.get(F.filter("all", lambda w: w["kind"] == _CUT), F.lit(0))["rank"]
    first = F.filter("all", lambda w: w["kind"] == _LEFT_OUT)  # leaving out any of several equal letters gives one word
    groups = groups.select("all", ranks.alias("ranks"), whole.alias("whole"), first.alias("first"))
    each = groups.select(F.explode("all").alias("w"), "ranks", "whole", "first")
    other = F.when(F.get("ranks", F.lit(0)) == F.col("w.rank"), F.get("ranks", F.lit(1))).otherwise(F.get("ranks", F.lit(0)))
    shorter = F.when(F.col("w.kind") == _LEFT_OUT, F.col("whole"))
    is_whole = F.col("w.kind") == _CUT
    count = F.when(is_whole, F.size("first")).otherwise(F.size("ranks") - 1 + shorter.isNotNull().cast("int"))
    best = F.when(is_whole, F.array_min(F.transform("first", lambda w: w["rank"]))).otherwise(F.least(other, shorter))
    found = each.select(F.col("w.rank.word").alias("word"), count.alias("count"), best.alias("best")).filter("count > 0")
    return found.groupBy("word").agg(F.sum("count").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """word, root: forms (word, form) followed to their end. Each is RATIO times as frequent, so chains are short."""
    links = save(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = broadcast_if_small(links.select(F.col("word").alias("root"), F.col("root").alias("next")))
        joined = save(links.join(further, "root", "left"), "spelling_roots")
        links = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return links


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n of every word of ``docs`` (text, ...) long and frequent enough.

    Two words are near if one inserted, deleted or replaced letter parts them; ``n_near`` counts them.
    ``form`` is the near word with the largest count (the first in code-point order on a tie) if that is
    at least RATIO times the word's own, else null; ``root`` follows forms to the last. Null and empty
    texts have no words; repeated rows count again; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = save(word_counts(docs), "word_counts")
    found = words.join(near_words(words), "word", "left")
    usual = -F.col("best.less") >= RATIO * F.col("n")
    found = save(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        ),
        "spelling_forms",
    )
    roots = broadcast_if_small(_last_forms(found.filter("form is not null")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

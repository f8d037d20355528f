"""Per-race ranking, top-k selection and picks.

A full ranking is a window per race. Only race keys with very many rows (a bad
import, a placeholder id, NULL) are numbered over range partitions of (race,
score) instead, which spreads them over many tasks; the ranks are the same.
Where only the first k ranks are needed (top-k, hits), the filter on
``row_number() <= k`` lets Spark keep at most k rows per race in every task
before the shuffle, so a hot race needs no special path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.ordering import global_row_number
from furlong.session import checkpoint_dir

PICK_STRATEGIES = ("top_k", "threshold")
#: Rows of one race that a single task still ranks.
WINDOW_ROWS = 100_000


def race_order(score_col: str = "score", tie_col: str = "horse_number", race_col: str = "race_id"):
    """Window of one race ordered by score descending, lower horse number first on
    ties, NULL scores last."""
    return Window.partitionBy(race_col).orderBy(F.col(score_col).desc_nulls_last(), F.col(tie_col).asc())


def _window_rank(df: DataFrame, score_col: str, rank_col: str, race_col: str) -> DataFrame:
    return df.withColumn(rank_col, F.row_number().over(race_order(score_col, race_col=race_col)))


def rank_in_race(
    df: DataFrame, score_col: str = "score", rank_col: str = "pred_rank", race_col: str = "race_id"
) -> DataFrame:
    """Ranks 1..n per race by descending score with no shared ranks."""
    sizes = df.groupBy(F.col(race_col).alias("_race")).agg(F.count(F.lit(1)).alias("_n"))
    checkpoint_dir(df.sparkSession)
    oversized = sizes.filter(F.col("_n") > WINDOW_ROWS).select("_race").checkpoint(eager=True)
    if oversized.isEmpty():
        return _window_rank(df, score_col, rank_col, race_col)
    same = F.col(race_col).eqNullSafe(F.col("_race"))
    order = [F.col(score_col).desc_nulls_last(), F.col("horse_number").asc_nulls_first()]
    spread = global_row_number(df.join(oversized, same, "left_semi"), order, by=[race_col], name=rank_col)
    rest = _window_rank(df.join(oversized, same, "left_anti"), score_col, rank_col, race_col)
    return rest.unionByName(spread.withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k_per_race(df: DataFrame, k: int = 3, score_col: str = "score", rank_col: str = "pred_rank") -> DataFrame:
    """Each race's ``k`` highest-scored runners.

    ``row_number() <= k`` over a race window is planned as a window group limit,
    which trims each race to ``k`` rows before the final sort.
    """
    return _window_rank(df, score_col, rank_col, "race_id").filter(F.col(rank_col) <= k)


def pick_flag(strategy: str = "top_k", k: int = 7, threshold: float | None = 0.5,
              rank_col: str = "pred_rank", score_col: str = "score") -> Column:
    """``top_k``: the first ``max(1, k)`` ranks; ``threshold``: score >= t (unset t = 0.5).

    A NULL score is never picked by threshold. Other strategies are rejected.
    """
    if strategy == "top_k":
        return F.col(rank_col) <= F.lit(max(1, int(k)))
    if strategy == "threshold":
        t = 0.5 if threshold is None else float(threshold)
        return F.coalesce(F.col(score_col) >= F.lit(t), F.lit(False))
    raise ValueError(f"unknown pick strategy {strategy!r}; expected one of {PICK_STRATEGIES}")


def add_picks(ranked: DataFrame, strategy: str = "top_k", k: int = 7, threshold: float | None = 0.5) -> DataFrame:
    """Adds ``pick`` to ranked runners, keeping every runner."""
    return ranked.withColumn("pick", pick_flag(strategy, k, threshold))

"""Ranking metrics of probabilities against top-three labels.

ROC AUC and step-wise average precision are computed exactly, pooled over rows,
and optionally per group (year, candidate and fold, ...). Rows are first reduced
to one row per distinct score with its positive and negative counts (a map-side
combined aggregate, so heavily tied scores cost nothing), then running totals in
descending score order give, at each distinct score ``s``, ``tp`` and ``fp``:
the positives and negatives scored at least ``s``. Then

    AUC = sum(neg_s * (tp_s - pos_s / 2)) / (P * N)
    AP  = sum(pos_s * tp_s / (tp_s + fp_s)) / P

which is the pair-counting AUC with ties as one half, and AP with tied scores as
one step and no interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.ordering import running_totals


def ranking_metrics(
    scored: DataFrame, by: list[str] | None = None, score_col: str = "score", label_col: str = "label"
) -> DataFrame:
    """Per ``by`` group (one row overall when empty): ``n_rows``, ``positives``,
    ``auc`` and ``ap`` over rows with a non-NULL score. Undefined metrics are NULL."""
    by = by or []
    steps = (
        scored.filter(F.col(score_col).isNotNull())
        .groupBy(*by, score_col)
        .agg(
            F.sum(F.col(label_col).cast("long")).alias("pos"),
            F.sum((1 - F.col(label_col)).cast("long")).alias("neg"),
        )
    )
    cum = running_totals(
        steps, by, [F.col(score_col).desc()], {"tp": F.col("pos"), "fp": F.col("neg")}
    )
    p = F.coalesce(F.sum("pos"), F.lit(0)).cast("long")
    n = F.coalesce(F.sum("neg"), F.lit(0)).cast("long")
    auc_num = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    ap_num = F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")))
    out = cum.groupBy(*by).agg(
        (p + n).alias("n_rows"),
        p.alias("positives"),
        F.when((p > 0) & (n > 0), auc_num / (p.cast("double") * n.cast("double"))).alias("auc"),
        F.when(p > 0, ap_num / p.cast("double")).alias("ap"),
    )
    return out


def topk_hits(
    scored: DataFrame,
    k: int = 3,
    by: list[str] | None = None,
    score_col: str = "score",
    label_col: str = "label",
) -> DataFrame:
    """Positives among each race's ``k`` highest scores, summed over races with any
    positive (``hits``), against all their positives (``total``); ``recall`` is
    hits / total. Ranks put NULL scores last and ties to the lower horse number.
    Empty input gives hits 0 and total 0.

    Only the first ``k`` ranks matter, so the ranking is a filtered
    ``row_number() <= k``, which Spark plans as a window group limit: each task
    keeps at most ``k`` rows per race before the shuffle. Totals are a plain
    grouped sum, combined map-side.
    """
    by = by or []
    keys = [*by, "race_id"]
    order = Window.partitionBy(*keys).orderBy(F.col(score_col).desc_nulls_last(), F.col("horse_number").asc())
    top = (
        scored.withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= k)
        .groupBy(*keys)
        .agg(F.sum(F.col(label_col)).cast("long").alias("h"))
    )
    totals = scored.groupBy(*keys).agg(F.sum(F.col(label_col)).cast("long").alias("t"))
    per_race = totals.filter(F.col("t") > 0).join(top, keys, "left")
    out = per_race.groupBy(*by).agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("total"),
    )
    return out.withColumn("recall", F.when(F.col("total") > 0, F.col("hits") / F.col("total")))

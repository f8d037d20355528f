"""Jobs that evaluate stored probabilities: pooled and grouped ranking metrics,
top-k hits, and the choice of the best search candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import parse
from furlong.operators import metrics
from furlong.operators.results import labelled_finishers
from furlong.operators.scores import evaluation_table as eval_rows
from furlong.operators.scores import labelled_candidate_scores
from furlong.session import read_table

SELECTION_POLICIES = ("cv_ap", "val_auc")


def _evaluation(spark: SparkSession, root: str) -> DataFrame:
    return eval_rows(read_table(spark, root, "runner_scores"), read_table(spark, root, "race_results"))


def evaluation_table(spark: SparkSession, root: str) -> DataFrame:
    """Production probabilities on held races paired with the top-three label."""
    return _evaluation(spark, root).select("race_id", "horse_number", "label", "score")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact pooled ROC AUC of the production probabilities."""
    return metrics.ranking_metrics(_evaluation(spark, root)).select("n_rows", "positives", "auc")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Exact pooled step-wise average precision of the production probabilities."""
    return metrics.ranking_metrics(_evaluation(spark, root)).select("n_rows", "positives", "ap")


def topk_hits(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top-three finishers among each race's k highest production scores."""
    hits = metrics.topk_hits(_evaluation(spark, root), k)
    return hits.select(F.lit(k).cast("int").alias("k"), "hits", "total", "recall")


def approx_roc_auc(spark: SparkSession, root: str, bins: int = 100_000) -> DataFrame:
    """ROC AUC from a fixed-width score histogram.

    Probabilities fall in ``bins`` equal bins of [0, 1]; one aggregation gives
    positive and negative counts per bin (at most ``bins + 1`` rows, so the
    running sums over them are a bounded, single small task). Pairs inside one
    bin count one half, which bounds the error by the share of such pairs.
    Counts are exact.
    """
    rows = _evaluation(spark, root).filter(F.col("score").isNotNull())
    # NaN sorts above every number, as in the exact metric: it takes the top bin.
    clipped = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    b = F.when(F.isnan("score"), F.lit(bins)).otherwise(F.floor(clipped * bins)).cast("long")
    hist = rows.groupBy(b.alias("bin")).agg(
        F.sum(F.col("label").cast("long")).alias("pos"),
        F.sum((1 - F.col("label")).cast("long")).alias("neg"),
    )
    # At most bins + 1 rows: a bounded ordered window.
    above = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0)))
    p = F.coalesce(F.sum("pos"), F.lit(0)).cast("long")
    n = F.coalesce(F.sum("neg"), F.lit(0)).cast("long")
    num = F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0))
    return hist.agg(
        (p + n).alias("n_rows"),
        p.alias("positives"),
        F.when((p > 0) & (n > 0), num / (p.cast("double") * n.cast("double"))).alias("auc"),
    )


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AP and AUC of each search candidate on each cross-validation fold."""
    rows = labelled_candidate_scores(read_table(spark, root, "runner_scores"), read_table(spark, root, "race_results"))
    out = metrics.ranking_metrics(rows, by=["candidate_id", "fold"])
    return out.select("candidate_id", "fold", "n_rows", "positives", "ap", "auc")


def cv_summary_of(folds: DataFrame) -> DataFrame:
    """Unweighted means of fold AP and AUC per candidate."""
    return folds.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("ap").alias("cv_ap"), F.avg("auc").alias("cv_auc")
    )


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean fold AP and mean fold AUC per search candidate."""
    return cv_summary_of(fold_metrics(spark, root))


def choose_best(summary: DataFrame, policy: str = "cv_ap", metric: str = "cv_ap", tie: str = "cv_auc",
                key: str = "candidate_id") -> DataFrame:
    """The winning row of a candidate summary.

    ``cv_ap``: among candidates within ``1e-8 + 1e-5 * |m|`` of the best AP ``m``,
    the highest AUC (NULL lowest), then the lowest id. ``val_auc``: the highest
    ``metric`` then the lowest id. Other policies raise ``ValueError``.
    """
    if policy not in SELECTION_POLICIES:
        raise ValueError(f"unknown selection policy {policy!r}; expected one of {SELECTION_POLICIES}")
    scored = summary.filter(F.col(metric).isNotNull())
    if policy == "val_auc":
        return scored.orderBy(F.col(metric).desc(), F.col(key).asc()).limit(1)
    best = scored.agg(F.max(metric).alias("m")).first()["m"]
    if best is None:
        return scored.limit(0)
    near = scored.filter(F.col(metric) >= F.lit(best - (1e-8 + 1e-5 * abs(best))))
    return near.orderBy(F.col(tie).desc_nulls_last(), F.col(key).asc()).limit(1)


def best_candidate(spark: SparkSession, root: str, policy: str = "cv_ap") -> DataFrame:
    """The search candidate with the best mean AP (near-ties to mean AUC) and its settings."""
    winner = choose_best(cv_summary(spark, root), policy)
    settings = read_table(spark, root, "model_candidates")
    return winner.join(settings, "candidate_id").select(
        "candidate_id", "cv_ap", "cv_auc", "num_leaves", "max_depth", "min_child_samples",
        "learning_rate", "n_estimators",
    )


def candidate_topk_hits(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Top-three hits of each candidate's out-of-fold probabilities."""
    rows = labelled_candidate_scores(read_table(spark, root, "runner_scores"), read_table(spark, root, "race_results"))
    return metrics.topk_hits(rows, k, by=["candidate_id"]).select("candidate_id", "hits", "total", "recall")


def _by_year(rows: DataFrame, k: int = 3) -> DataFrame:
    """Counts, AUC, AP and top-k hits per year; rows of undated races belong to no year."""
    rows = rows.filter(F.col("year").isNotNull())
    counts = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("label").cast("long")).alias("positives")
    )
    ranked = metrics.ranking_metrics(rows, by=["year"]).select("year", "auc", "ap")
    hits = metrics.topk_hits(rows, k, by=["year"]).select("year", "hits", "total")
    out = counts.join(ranked, "year", "left").join(hits, "year", "left")
    return out.select(
        F.col("year").cast("int"), F.col("n_rows").cast("long"), F.col("positives").cast("long"),
        "auc", "ap",
        F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    )


def market_baseline_metrics(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per race year, how well the betting market (score 1 / odds) ranks top-three finishers."""
    rows = labelled_finishers(read_table(spark, root, "race_results"))
    odds = parse.parse_odds("odds_raw")
    rows = rows.filter(F.coalesce(odds > 0, F.lit(False))).select(
        "race_id", "horse_number", "label", (F.lit(1.0) / odds).alias("score"),
        F.year("race_date").alias("year"),
    )
    return _by_year(rows, k)


def production_metrics_by_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per race year, AUC, AP and top-three hits of the production probabilities."""
    rows = _evaluation(spark, root).withColumn("year", F.year("race_date"))
    return _by_year(rows, k)


# Lower edges of the win-odds bands used to check how well odds price a top-three finish.
ODDS_BANDS = [1.0, 2.0, 3.0, 5.0, 10.0, 20.0, 50.0]


def odds_calibration(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    """Per win-odds band: runners, top-three finishes, their rate and the mean
    market-implied win probability (1 / odds) of current finishers.

    The band is computed per row from a fixed list of edges, so the whole job is
    one map-side-combined aggregation.
    """
    rows = labelled_finishers(read_table(spark, root, "race_results"), top_n)
    odds = parse.parse_odds("odds_raw")
    rows = rows.select(odds.alias("odds"), "label").filter(F.coalesce(F.col("odds") > 0, F.lit(False)))
    low = F.lit(None).cast("double")
    for edge in ODDS_BANDS:
        low = F.when(F.col("odds") >= edge, F.lit(edge)).otherwise(low)
    uppers = dict(zip(ODDS_BANDS, ODDS_BANDS[1:] + [None]))
    high = F.lit(None).cast("double")
    for edge, upper in uppers.items():
        high = F.when(F.col("band_low") == edge, F.lit(upper).cast("double")).otherwise(high)
    banded = rows.withColumn("band_low", low)
    out = banded.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("runners"),
        F.sum(F.col("label").cast("long")).alias("top3"),
        F.avg(F.lit(1.0) / F.col("odds")).alias("mean_implied"),
    )
    return out.select(
        "band_low", high.alias("band_high"), "runners", "top3",
        (F.col("top3") / F.col("runners")).alias("top3_rate"), "mean_implied",
    )

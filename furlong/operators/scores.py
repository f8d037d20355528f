"""Stored model scores: production scores, candidate scores and evaluation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.results import labelled_finishers


def production_scores(scores: DataFrame) -> DataFrame:
    """Scores of the production model (``candidate_id`` NULL), one per runner.

    Rows equal in candidate, race and horse number are copies, so dropping
    duplicates on the runner key (a map-side combined aggregate) keeps one.
    """
    prod = scores.filter(F.col("candidate_id").isNull())
    return prod.dropDuplicates(["race_id", "horse_number"]).select("race_id", "horse_number", "score")


def candidate_scores(scores: DataFrame) -> DataFrame:
    """Out-of-fold scores of search candidates, one per candidate and runner."""
    cand = scores.filter(F.col("candidate_id").isNotNull())
    return cand.dropDuplicates(["candidate_id", "race_id", "horse_number"]).select(
        "candidate_id", "fold", "race_id", "horse_number", "score"
    )


def evaluation_table(scores: DataFrame, results: DataFrame, top_n: int = 3) -> DataFrame:
    """Production scores paired with the true top-three label of current finishers."""
    labels = labelled_finishers(results, top_n).select("race_id", "horse_number", "label", "race_date")
    return production_scores(scores).join(labels, ["race_id", "horse_number"], "inner")


def labelled_candidate_scores(scores: DataFrame, results: DataFrame, top_n: int = 3) -> DataFrame:
    """Candidate scores joined to labelled finishers; unmatched rows are dropped."""
    labels = labelled_finishers(results, top_n).select("race_id", "horse_number", "label")
    return candidate_scores(scores).join(labels, ["race_id", "horse_number"], "inner")

"""Jobs that build the training table and its race-grouped splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import features
from furlong.operators import splits
from furlong.operators.history import DEFAULT_TARGET_PATTERN
from furlong.session import read_table
from furlong.sources.snapshots import publish_csv, publish_parquet, store_path


def _results(spark: SparkSession, root: str) -> DataFrame:
    results = read_table(spark, root, "race_results")
    if results.isEmpty():
        raise ValueError("no result rows to build from")
    return results


def enrich_results_with_form(spark: SparkSession, root: str, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """Current runners with prior form, saved as a typed snapshot and read back."""
    enriched = features.enrich_results_with_form(
        _results(spark, root), read_table(spark, root, "horse_history"), pattern
    )
    return publish_parquet(enriched, store_path(spark, "enriched_results", root))


def save_training(spark: SparkSession, table: features.TrainingTable, kind: str, root: str) -> DataFrame:
    """Write the table as CSV, its malformed rows to a quarantine table, and read the table back."""
    base = store_path(spark, kind, root)
    publish_parquet(table.quarantine, base + "/quarantine")
    return publish_csv(table.rows, base + "/table", features.TRAINING_SCHEMA)


def training_table(spark: SparkSession, root: str, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """The training table as computed (not saved)."""
    return features.build_training_table(
        _results(spark, root), read_table(spark, root, "horse_history"), pattern
    ).rows


def build_training_table(spark: SparkSession, root: str, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """The eight-column training table, written as CSV with a header and read back;
    malformed rows are written to a quarantine table with the reason."""
    table = features.build_training_table(_results(spark, root), read_table(spark, root, "horse_history"), pattern)
    return save_training(spark, table, "training_table", root)


def target_race_training_table(spark: SparkSession, root: str, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """The training table restricted to editions of the target race."""
    enriched = features.enrich_results_with_form(
        _results(spark, root).select(*features.TRAINING_INPUTS), read_table(spark, root, "horse_history"), pattern
    )
    target = enriched.filter(F.coalesce(F.col("race_name").rlike(pattern), F.lit(False)))
    if target.isEmpty():
        raise ValueError(f"no result rows of races matching {pattern!r}")
    table = features.training_table_from_enriched(target)
    return save_training(spark, table, "target_training_table", root)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """race_id and the seven configured features, failing on absent columns."""
    return features.select_features(training_table(spark, root))


def horse_number_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Horse numbers seen in training, in encoding order."""
    return features.horse_number_vocabulary(training_table(spark, root))


def vocabulary_values(vocab: DataFrame) -> list[int]:
    """The vocabulary as a list (it has one entry per distinct horse number)."""
    return [int(r["horse_number"]) for r in vocab.orderBy("position").collect()]


def training_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Training rows encoded as model inputs with the label."""
    table = training_table(spark, root)
    values = vocabulary_values(features.horse_number_vocabulary(table))
    return features.design_matrix(table, values)


def group_split(spark: SparkSession, root: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Whole races assigned to train or test."""
    return splits.group_split(training_table(spark, root), "race_id", test, seed).select(
        "race_id", "n_rows", "is_test"
    )


def _train_races(spark: SparkSession, root: str) -> DataFrame:
    return group_split(spark, root).filter(~F.col("is_test")).select("race_id", "n_rows")


def group_kfold(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Training races in k round-robin folds by size."""
    return splits.group_kfold(_train_races(spark, root), k).select("race_id", "n_rows", "fold")


def group_kfold_balanced(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Training races in k greedy folds, largest first to the lightest fold."""
    return splits.group_kfold_balanced(_train_races(spark, root), k)


def validation_holdout(spark: SparkSession, root: str, frac: float = 0.1, seed: int = 12) -> DataFrame:
    """A tenth of the training races, at least one, set aside for early stopping."""
    return splits.validation_holdout(_train_races(spark, root), "race_id", frac, seed).select(
        "race_id", "is_validation"
    )


def class_weight_of(train_rows: DataFrame, top_n: int = 3) -> DataFrame:
    """positives, negatives and weight = negatives / positives (1.0 without positives)."""
    label = (F.col("finish") <= top_n).cast("long")
    agg = train_rows.agg(
        F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum(1 - label), F.lit(0)).cast("long").alias("negatives"),
    )
    return agg.withColumn(
        "weight",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)),
    )


def class_weight(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class weight from the training races."""
    table = training_table(spark, root)
    train = table.join(_train_races(spark, root).select("race_id"), "race_id", "left_semi")
    return class_weight_of(train)


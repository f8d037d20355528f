"""Training and scoring inputs: enriched runners, the training table, the
horse-number vocabulary and the fixed model layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.functions import parse
from furlong.operators.history import DEFAULT_TARGET_PATTERN, prior_form
from furlong.operators.joins import attach_by_key
from furlong.operators.results import current_results, keep_finishers, training_row_problems

FORM_COLUMNS = ["avg_prize", "avg_finish"]
NUMERIC_FEATURES = ["odds", "popularity", "weight", "weight_delta", "avg_prize", "avg_finish"]
# Configured training columns in order; the target (finish) is removed before fitting.
CONFIGURED_FEATURES = [
    "finish",
    "horse_number",
    "odds",
    "popularity",
    "weight",
    "weight_delta",
    "avg_prize",
    "avg_finish",
]
TARGET = "finish"
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("race_id", T.StringType()),
        T.StructField("finish", T.IntegerType()),
        T.StructField("horse_number", T.IntegerType()),
        T.StructField("odds", T.DoubleType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("weight_delta", T.IntegerType()),
        T.StructField("avg_prize", T.DoubleType()),
        T.StructField("avg_finish", T.DoubleType()),
    ]
)
CARD_NUMBERS = list(range(1, 19))


def enrich_results_with_form(
    results: DataFrame, history: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Current runner rows with prior form (mean prize and finish below the target race).

    History is cut to the runners' horses with a left-semi join before the form
    aggregate. Runners without a horse id, an anchor or rows below it get NULLs.
    """
    runners = current_results(results)
    history = history.join(
        runners.select("horse_id").filter(F.col("horse_id").isNotNull()).distinct(), "horse_id", "left_semi"
    )
    form = prior_form(history, pattern)
    enriched = attach_by_key(runners, form, "horse_id", FORM_COLUMNS)
    return enriched.drop("fetched_at")


@dataclass
class TrainingTable:
    rows: DataFrame
    quarantine: DataFrame


def training_table_from_enriched(enriched: DataFrame, keep: list[str] | None = None) -> TrainingTable:
    """Finishers with strictly parsed weight and odds, and the columns ``keep``; malformed ones go to quarantine."""
    checked = training_row_problems(keep_finishers(enriched))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        "race_id", "horse_number", "weight_raw", "odds_raw", "reason"
    )
    good = checked.filter(F.col("reason").isNull())
    weight, delta = parse.split_weight_strict("weight_raw")
    rows = good.select(
        "race_id",
        "finish",
        "horse_number",
        F.col("odds_raw").cast("double").alias("odds"),
        "popularity",
        weight.alias("weight"),
        delta.alias("weight_delta"),
        *FORM_COLUMNS,
        *(keep or []),
    )
    return TrainingTable(rows, quarantine)


TRAINING_INPUTS = ["race_id", "horse_number", "fetched_at", "finish_raw", "odds_raw", "popularity", "weight_raw",
                   "horse_id", "race_name"]


def build_training_table(
    results: DataFrame, history: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN
) -> TrainingTable:
    """The eight-column training table keyed by race and horse number."""
    return training_table_from_enriched(enrich_results_with_form(results.select(*TRAINING_INPUTS), history, pattern))


def select_features(df: DataFrame, features: list[str] | None = None, target: str = TARGET,
                    keys: tuple[str, ...] = ("race_id",)) -> DataFrame:
    """The configured feature columns in order, without the target.

    Raises ``ValueError`` naming every configured column that is absent.
    """
    features = [f for f in (features or CONFIGURED_FEATURES) if f != target]
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"missing feature columns: {', '.join(missing)}")
    return df.select(*keys, *features)


def horse_number_vocabulary(training: DataFrame, col: str = "horse_number") -> DataFrame:
    """Distinct horse numbers of the training table in encoding (ascending) order."""
    values = training.select(col).filter(F.col(col).isNotNull()).distinct()
    return values.select(
        F.col(col).cast("int").alias("horse_number"),
        F.row_number().over(_vocab_window(col)).cast("int").alias("position"),
        F.concat(F.lit("horse_number_"), F.col(col).cast("string")).alias("column_name"),
    )


def _vocab_window(col: str):
    # The vocabulary holds one row per distinct horse number (a field has at
    # most a few dozen), so ordering it in one window is bounded.
    return Window.orderBy(F.col(col))


def one_hot(df: DataFrame, values: list[int], col: str = "horse_number") -> list:
    """0/1 columns ``horse_number_<v>`` for each vocabulary value; unseen values give all zeros."""
    return [
        F.when(F.col(col) == F.lit(v), 1).otherwise(0).cast("int").alias(f"horse_number_{v}")
        for v in values
    ]


def design_matrix(training: DataFrame, values: list[int], label_top_n: int = 3) -> DataFrame:
    """Training rows as model inputs: keys, label, six numeric columns, then indicators."""
    return training.select(
        "race_id",
        "horse_number",
        (F.col("finish") <= label_top_n).cast("int").alias("label"),
        *NUMERIC_FEATURES,
        *one_hot(training, values),
    )


def align_features(card_with_form: DataFrame, values: list[int] | None = None) -> DataFrame:
    """Card runners in the model's fixed layout: six numbers, then the indicators.

    Missing numeric values stay NULL; numbers outside the vocabulary encode as all zeros.
    """
    values = values if values is not None else CARD_NUMBERS
    return card_with_form.select(
        "race_id",
        "horse_number",
        F.col("odds").cast("double").alias("odds"),
        F.col("popularity").cast("int").alias("popularity"),
        F.col("weight").cast("int").alias("weight"),
        F.col("weight_delta").cast("int").alias("weight_delta"),
        F.col("avg_prize").cast("double").alias("avg_prize"),
        F.col("avg_finish").cast("double").alias("avg_finish"),
        *one_hot(card_with_form, values),
    )


"""Race cards of upcoming races: captured lines, naming, parsing and filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import parse

# Names of the 15 values of a card line, by 1-based position; None marks unused values.
CARD_FIELDS = [
    "bracket",
    "horse_number_raw",
    None,
    "horse_name",
    "horse_id",
    "sex_age",
    "load",
    "jockey",
    "jockey_id",
    None,
    "weight_raw",
    "odds_raw",
    "popularity_raw",
    None,
    None,
]
CARD_WIDTH = 15
# Line widths that hold a runner: 15 values, or 17 with two trailing extras.
CARD_LINE_WIDTHS = (15, 17)


def name_card_cells(df: DataFrame, cells_col: str = "cells", keep: list[str] | None = None) -> DataFrame:
    """Keep lines of 15 or 17 values (scratched horses give other widths) and name
    the first 15 by position; unused positions are dropped."""
    keep = keep if keep is not None else [c for c in df.columns if c != cells_col]
    kept = df.filter(F.size(cells_col).isin(*CARD_LINE_WIDTHS))
    named = [
        F.get(F.col(cells_col), i).alias(name) for i, name in enumerate(CARD_FIELDS) if name is not None
    ]
    return kept.select(*keep, *named)


def filter_card_rows(card_entries: DataFrame) -> DataFrame:
    """Card lines of 15 or 17 values, cut to 15 and named, exactly as captured."""
    return name_card_cells(card_entries, keep=["race_id", "row_pos"])


def card_runners(card_entries: DataFrame) -> DataFrame:
    """Named card lines with ``horse_number`` as an integer."""
    return filter_card_rows(card_entries).withColumn(
        "horse_number", F.trim("horse_number_raw").try_cast("int")
    )


def fill_popularity(df: DataFrame, raw_col: str = "popularity_raw", race_col: str = "race_id") -> DataFrame:
    """``popularity``: the raw cell as an integer when it is ASCII digits, else
    (``**``, blank, junk) the number of lines in that race plus one.

    Lines per race are a grouped count (combined map-side) joined back on the
    race, NULL races included; a race holding a large share of the lines is a
    skewed join partition that adaptive execution splits, where a window per
    race would keep it in one task.
    """
    sizes = df.groupBy(F.col(race_col).alias("_field_race")).agg(F.count(F.lit(1)).alias("_field"))
    joined = df.join(sizes, F.col(race_col).eqNullSafe(F.col("_field_race")), "left")
    filled = joined.withColumn(
        "popularity", F.coalesce(parse.parse_popularity(raw_col), (F.col("_field") + 1).cast("int"))
    )
    return filled.drop("_field_race", "_field")


def prepare_card(card_entries: DataFrame) -> DataFrame:
    """Card runners parsed into model inputs: lenient weight, odds and filled popularity."""
    return prepare_named_card(card_runners(card_entries))


def prepare_named_card(named: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Named card lines (from captured cells or rendered pages) parsed into model inputs, with the columns ``keep``."""
    runners = fill_popularity(named)
    weight, delta = parse.split_weight_lenient("weight_raw")
    return runners.select(
        "race_id",
        "horse_number",
        "horse_id",
        weight.alias("weight"),
        delta.alias("weight_delta"),
        parse.parse_odds("odds_raw").alias("odds"),
        "popularity",
        *(keep or []),
    )

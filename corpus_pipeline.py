"""Prepare a text corpus for language-model training, one stage after another.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables, and returns the documents it keeps. ``run`` writes each
stage's result as Parquet in the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.llm.decontaminate import drop_contaminated
from furlong.llm.exact_dedup import drop_exact_copies
from furlong.llm.ngram_join import keep_one_of_similar
from furlong.llm.quality import drop_low_quality
from furlong.llm.tables import save
from furlong.llm.tokenise import default_rank_file, round_trip
from furlong.session import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike trusted text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each class of texts that share four fifths of their five-word shingles."""
    return keep_one_of_similar(docs, size=5, percent=80)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return round_trip(docs, default_rank_file())


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark passages", unseen_benchmarks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"stage_{name.replace(' ', '_')}")
    return docs

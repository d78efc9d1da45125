"""Corpus preparation in stages, from raw documents to a weighted training mix.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it
kept; ``folder`` holds the other corpus tables. :func:`run` writes each stage's result as
Parquet under the shared folder and reads it back for the next one, so that a failure never
costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crumbline.llm import decontamination, mixing, quality_rules, repeated_lines, similarity
from crumbline.session import shared_dir, store
from crumbline.sources.tables import read_table


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones."""
    return repeated_lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without notable parts of ``benchmark`` items."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix of all sources, as pieces of documents in training order."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("quality rules", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), f"{base}/stage-{number}")
    return docs

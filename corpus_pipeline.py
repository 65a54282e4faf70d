"""From raw documents to training tokens, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written as
Parquet and read back as the next stage's documents, so a failure repeats one stage.
``data_dir`` holds the other tables, such as ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.decontaminate import keep_clean
from fleetlens.llm.mixing import apply_mix
from fleetlens.llm.ngram_join import keep_one_per_class
from fleetlens.llm.quality import keep_good
from fleetlens.llm.token_records import describe_records
from fleetlens.session import materialize


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and improbable texts."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class (five words, 80% similar)."""
    return keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return keep_clean(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents until every source has its share of the words."""
    return apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token records and an index; return position, length and checksum of each."""
    return describe_records(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", mixture),
    ("token records", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

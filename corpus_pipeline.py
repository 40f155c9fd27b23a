"""From raw documents to training sequences: the steps of a text corpus in order.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns of ``documents``; the last
returns the packed pieces. ``run`` writes every stage's output to the shared scratch folder and reads it back, so a lost
executor costs at most one stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm import decontamination, packing, personal_data, quality, simhash
from linecraft.llm.queries import GOOD_FROM, quality_model
from linecraft.llm.tokenizer import default_path
from linecraft.session import scratch_path
from linecraft.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality_model(spark, tables_dir), GOOD_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, distance=3)


def unleaked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def sanitised_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks personal data and what discloses it."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens; each ends with token 1."""
    return packing.pack_documents(docs, default_path(), end_id=1, capacity=2048)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unleaked_documents),
    ("personal_data", sanitised_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a tables folder and returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

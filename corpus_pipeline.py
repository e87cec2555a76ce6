"""From raw documents to a training mix: a corpus pipeline in five stages.

Each stage works on all that the one before it kept. Stages get the folder of tables
for what they need beside the documents: quality labels and benchmark passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm import chunk_dedup, decontaminate, jaccard_join, mixing, quality
from clickcredit.runtime import scratch_path
from clickcredit.sources.tables import read_table


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.good_documents(documents, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops near duplicates; the document with the smallest id of each group stays."""
    return jaccard_join.without_near_duplicates(documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document holds out of later ones."""
    return chunk_dedup.without_repeats(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontaminate.without_leaks(documents, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Takes documents as often as their source's weight asks for."""
    return mixing.mixed_documents(documents)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``. Each result is written to a table below the
    checkpoint folder and read again, so a lost executor costs one stage at most."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents

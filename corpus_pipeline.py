"""Prepares a training corpus: five stages, each a written table.

Documents that fail the quality rules go; of near-duplicates one stays;
passages that repeat across documents stay in one of them; documents holding
benchmark items go; the rest is put in an order that mixes the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.llm import decontaminate, mixing, passages, quality, simhash
from meteolake.llm.common import scratch_folder
from meteolake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passages.cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds mix_slot, mix_part and mix_offset; rows are written in this order."""
    return mixing.mix_sources(docs).orderBy("mix_slot", "mix_part", "mix_offset")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; returns the last table."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

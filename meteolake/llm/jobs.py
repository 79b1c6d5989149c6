"""Jobs over a folder of Parquet tables: each applies one operator to a table.

All take (spark, folder) and return the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    collocations, decontaminate, hard_negatives, language, licenses, mixing, passages, personal, quality, scoring, simhash, warc,
)
from meteolake.llm.common import scratch_folder
from meteolake.sources.tables import read_table


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share with others."""
    return passages.list_repeats(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.score_quality(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.hex_fingerprints(simhash.group_near_duplicates(read_table(spark, folder, "documents")))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix of the sources at tempered weights."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, re-parameterised ones included."""
    leaks = decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.drop("doc_key")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = language.in_fold(F.col("doc_id"), 5)
    found = language.identify(documents, language.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and reads their records back."""
    archives = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives, date="2000-01-01T00:00:00Z")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.read_archives(spark, archives).select(*columns)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Model and word-frequency scores of every document.

    Both learn from nine tenths of the documents, told apart by their ids.
    """
    documents = read_table(spark, folder, "documents")
    held_out = language.in_fold(F.col("doc_id"), 10)
    scored = scoring.score_texts(documents, documents.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, places and their digest."""
    found = personal.with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("personal", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal.SETTLED],
        F.sha2(personal.places(of(*personal.SETTLED)), 256).alias("base_sha256"),
        personal.places(F.col("personal")).alias("spans"),
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after some labels were changed.

    Every seventh vector gets the next label, so that close vectors of another
    label exist. Components are rounded to 1/256, which makes scores exact.
    """
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    rounded = F.transform("embedding", lambda x: F.when(finite(x), F.floor(x.cast("double") * 256)))
    rows = vectors.select("vec_id", label.alias("label"), rounded.alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 50 == 0)

"""Training-data jobs: each takes a Spark session and the folder of tables and applies
one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import chat, decontamination, html, language, lines, manifest, mixing, ngram_join, pii, quality, secrets, spotsigs
from rebuy.llm.hard_negatives import hard_negatives as mine_negatives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with how many look live or copied."""
    return secrets.secret_report(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Spot-signature fingerprints of every document and of an edited version of it."""
    return spotsigs.fingerprint_report(table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return chat.rotate_perspectives(table(spark, folder, "conversations"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return lines.line_report(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = decontamination.benchmark_hits(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, checked against texts of which a fifth was tampered with."""
    return manifest.tampering_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language.language_report(table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """The hardest negatives of every hundredth embedding, with a seventh of the labels moved on by one."""
    vectors = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", moved), F.col("id") % 100 == 0)

"""From raw documents to a training mix: reject poor documents, drop repeated lines, keep
one of each group of near duplicates, drop benchmark leaks, and mix the sources.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before
it kept. Between stages the documents are written to the shared checkpoint folder, so a
lost executor costs no earlier stage. All but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm.decontamination import drop_contaminated
from rebuy.llm.jobs import table
from rebuy.llm.lines import drop_repeated_lines
from rebuy.llm.mixing import mix
from rebuy.llm.ngram_join import drop_near_duplicates
from rebuy.llm.quality import keep_good
from rebuy.operators.relational import materialize


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs, table(spark, folder, "labels"))


def dedupe_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without lines that repeat earlier ones; ``n_chars`` counts what is left."""
    left = drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def dedupe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    return mix(docs)


STAGES = [
    ("quality classifier", reject_poor),
    ("line dedup", dedupe_lines),
    ("n-gram Jaccard join", dedupe_documents),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)

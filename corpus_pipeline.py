"""Prepare a document corpus for training a language model.

Five stages run one after another. Each reads what the one before wrote:

1. poor documents go, by a classifier trained on weak labels;
2. lines that recur across documents go;
3. of near-duplicate documents one stays;
4. documents with passages of the benchmark go;
5. the sources are mixed by weight, which repeats some documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pagesift.llm import decontamination, line_templates, mixing, quality, simhash
from pagesift.llm.tables import written
from pagesift.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without recurring lines, and their lengths."""
    cleaned = line_templates.without_recurring_lines(docs)
    same = F.col("n_dropped") == 0
    return cleaned.withColumn("doc", F.col("doc").withField("text", F.col("text")).withField(
        "n_chars", F.when(same, F.col("doc.n_chars")).otherwise(F.length("text")))).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_recurring_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

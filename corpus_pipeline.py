"""Prepares documents for training: five stages, each on all that the one before has kept.

Each stage takes the session, the documents and the folder of the other tables,
and returns documents with the same columns. :func:`run` writes every stage's
result to the cluster's shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.decontamination import find_passages
from pulsegrid.llm.line_index import drop_shared_lines
from pulsegrid.llm.mixing import mix_documents
from pulsegrid.llm.near_duplicates import link_similar
from pulsegrid.llm.passage_model import score_quality
from pulsegrid.llm.queries import QUALITY_LIMIT, quality_model
from pulsegrid.session import run_dir
from pulsegrid.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, quality_model(spark, sf_dir)).where(F.col("score") >= QUALITY_LIMIT).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share, and without documents of such lines alone."""
    kept = drop_shared_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("kept_text") != ""))
    whole = kept.select("row.*", "kept_text", "n_dropped")
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept_text")).otherwise(F.col("n_chars")).cast("bigint")
    return whole.withColumns(changed).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id."""
    others = link_similar(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens are nearer to even shares of sources, languages and topics, with its probabilities."""
    return docs.join(mix_documents(docs).select("doc_id", "topic", "n_tokens", "probability"), "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

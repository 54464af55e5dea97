"""The corpus jobs over a folder of tables: each takes the session and the folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.decontamination import find_passages
from pulsegrid.llm.disclosure import personal_data_digests, sanitise
from pulsegrid.llm.hard_negatives import mine_hard_negatives
from pulsegrid.llm.line_index import drop_shared_lines
from pulsegrid.llm.mixing import mix_documents
from pulsegrid.llm.near_duplicates import link_similar
from pulsegrid.llm.passage_model import PassageModel, fit_quality_model, score_quality
from pulsegrid.llm.phrases import compare_after_edit
from pulsegrid.llm.quality_rules import clean_lines
from pulsegrid.llm.secrets import scan_secrets, secret_digests
from pulsegrid.llm.token_counts import count_tokens, read_pieces
from pulsegrid.llm.vectors import with_integers
from pulsegrid.llm.warc import read_archive, write_archive
from pulsegrid.llm.whitening import whiten
from pulsegrid.session import run_dir
from pulsegrid.sources.tables import read_table

# Scores from here on count as good.
QUALITY_LIMIT = 0.3


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and the places of all spans."""
    return secret_digests(scan_secrets(read_table(spark, base_dir, "documents")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it is in and its number of links."""
    return link_similar(read_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents sampled so that tokens by source, language and topic come nearer to even shares."""
    return mix_documents(read_table(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, and the words that would disclose it: counts and places."""
    return personal_data_digests(sanitise(read_table(spark, base_dir, "documents")))


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it is kept after its bad lines are gone."""
    return clean_lines(read_table(spark, base_dir, "documents")).drop("cleaned_text")


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, how many go because other documents have them too, and a digest of the rest."""
    return drop_shared_lines(read_table(spark, base_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"), read_pieces())


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then list the records as the archive holds them."""
    folder = run_dir(spark, "warc")
    write_archive(read_table(spark, base_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels the quality model never sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(spark: SparkSession, base_dir: str) -> PassageModel:
    labels = read_table(spark, base_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_quality_model(read_table(spark, base_dir, "documents"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_quality(read_table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scored.select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 main components of all of them."""
    rows = with_integers(read_table(spark, base_dir, "embeddings"), "embedding", 64, 1_000_000)
    return whiten(rows, "vec_id")


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth embedding and its nearest ones of the same label, those of other labels that score a little less."""
    rows = with_integers(read_table(spark, base_dir, "embeddings"), "embedding", 256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), "vector"))


def edited_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return compare_after_edit(read_table(spark, base_dir, "documents"))

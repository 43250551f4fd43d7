"""The operators over the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.llm.byte_bpe import token_digests
from demandlab.llm.decontamination import find_leaks
from demandlab.llm.language_id import identify_languages
from demandlab.llm.license_scan import scan_licenses
from demandlab.llm.nearest import nearest_neighbours
from demandlab.llm.ngram_join import similar_documents as group_documents
from demandlab.llm.repeated_passages import repetition_report
from demandlab.llm.secret_scan import secret_report
from demandlab.llm.token_alignment import alignment_report
from demandlab.llm.toxicity import score_toxicity
from demandlab.llm.url_filter import judge_urls
from demandlab.llm.warc import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they stand."""
    return secret_report(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of what it decodes to."""
    return token_digests(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents and would spoil an evaluation."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents")).drop("blocks")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by code length under byte context trees."""
    return identify_languages(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, repeated payloads once, and read the archive back."""
    return archive_pages(_table(spark, data_dir, "pages"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and the rule that says so."""
    return judge_urls(_table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_documents(_table(spark, data_dir, "documents"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment_report(_table(spark, data_dir, "documents"))


def document_repetitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that stand elsewhere too."""
    return repetition_report(_table(spark, data_dir, "documents"))

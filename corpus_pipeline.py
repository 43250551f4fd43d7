"""From raw documents to token ids: the stages of a training corpus, each stored before the next.

``run(spark, data_dir)`` reads ``documents`` and ``benchmark`` from ``data_dir``. Every stage
works on all documents that the one before it kept and, but for the last, returns the columns
of ``documents``. Null texts are rejected by the first stage; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm.byte_bpe import ByteBpe
from demandlab.llm.decontamination import drop_leaked
from demandlab.llm.language_id import UNKNOWN, fit_languages, language
from demandlab.llm.ngram_join import drop_similar
from demandlab.llm.secret_scan import mask_secrets
from demandlab.session import work_dir


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language: with letters, and shorter in its code than as plain bytes."""
    told = language("text", fit_languages(docs))
    return docs.where((told["lang"] != UNKNOWN) & (told["bits_per_byte"] < 8))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies.

    Near copies share 80 % of their five-word sequences, so one changed word in fifty is allowed.
    """
    return drop_similar(docs, size=5, percent=80)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    text = mask_secrets("text")
    masked = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit integers) in place of each text."""
    return (docs.withColumn("ids", ByteBpe(spark).encode("text")).drop("text")
            .withColumn("n_tokens", F.expr("octet_length(ids) div 4")))


STAGES = [
    ("language identification", keep_languages),
    ("n-gram similarity join", keep_one_of_each_group),
    ("benchmark decontamination", keep_unleaked),
    ("secret scan", mask_credentials),
    ("byte-level BPE", encode),
]


# Documents sent to Python at once. Every core of an executor holds such a batch several times
# over, and whole texts are far longer than the values that Spark's own default is meant for.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    usual = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        for place, (_, stage) in enumerate(STAGES):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
            docs = spark.read.parquet(f"{folder}/{place}")
    finally:
        spark.conf.set(_BATCH_SETTING, usual)
    return docs

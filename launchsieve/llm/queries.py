"""Ready-to-run reports over a folder of corpus tables (documents, labels, embeddings)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchsieve.llm.exact_dedup import exact_duplicates
from launchsieve.llm.language import identify_languages
from launchsieve.llm.licenses import license_report
from launchsieve.llm.mixing import mix_report, word_count
from launchsieve.llm.packing import pack
from launchsieve.llm.pages import main_texts
from launchsieve.llm.repeated_spans import repeated_spans
from launchsieve.llm.secrets import secret_report
from launchsieve.llm.shingle_join import shingle_join
from launchsieve.llm.toxicity import score_toxicity
from launchsieve.llm.vector_links import link_vectors

#: Scores from here on count as toxic.
TOXIC_FROM = 0.7


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    found = identify_languages(_documents(spark, folder), fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return shingle_join(_documents(spark, folder), size=3, percent=90)


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of documents of similar length within a token budget, counting words."""
    return pack(_documents(spark, folder).select("doc_id", word_count("text").alias("tokens")))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those whose texts are equal without white space."""
    return exact_duplicates(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes of every document."""
    return mix_report(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that repeat anywhere."""
    found = repeated_spans(_documents(spark, folder), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_report(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is held out of training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = score_toxicity(_documents(spark, folder), labels, fold(3) != 1)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.9)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_report(_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))

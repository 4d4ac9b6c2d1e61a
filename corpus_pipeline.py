"""Prepares a corpus for training: filter, deduplicate, mix and batch its documents.

Each stage takes (spark, docs, folder) and gives the next stage's documents; the
last gives the batches. ``run`` applies them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchsieve.llm.exact_dedup import exact_duplicates, text_digest
from launchsieve.llm.mixing import mix_report, word_count
from launchsieve.llm.packing import pack
from launchsieve.llm.queries import TOXIC_FROM
from launchsieve.llm.scratch import Scratch
from launchsieve.llm.shingle_join import shingle_join
from launchsieve.llm.toxicity import score_rows


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit; learns from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_rows(docs, labels, F.lit(True), docs.columns).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, and one row of each repeated document."""
    name = lambda digest: F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias("name")
    stay = exact_duplicates(docs).where("kept").select(name(F.col("text_sha256")))
    rows = docs.select(name(text_digest("text")), F.struct(*docs.columns).alias("row"))
    # Both steps go by name, so the texts are dealt once.
    return rows.join(stay, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return _without(docs, shingle_join(docs, size=5, percent=80).where("doc_id <> component_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix to target weights takes it, to the nearest whole document."""
    taken = mix_report(docs).where("size > 0").groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    return docs.join(taken.where("times > 0"), "doc_id").withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def batch(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and place of every document of the mix."""
    return pack(docs.select("doc_id", word_count("text").alias("tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", batch),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` of the folder; a stage's table in the shared folder goes once the next one is stored."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = ()
    for name, stage in STAGES:
        table = name.replace(" ", "-")
        docs = scratch.store(stage(spark, docs, folder), table)
        scratch.drop(*before)
        before = (table,)
    return docs

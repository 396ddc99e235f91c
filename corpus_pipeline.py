"""From raw documents to a token store: a corpus is cleaned, mixed and encoded in stages.

Each stage is a function of (spark, docs, tables_dir). What it returns is written and read
again before the next one starts, so a stage never computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.decontamination import contamination
from postwave.llm.jobs import stored_tokens
from postwave.llm.language_id import UNDETERMINED, fit_languages, language
from postwave.llm.mixing import mix
from postwave.llm.near_duplicates import near_duplicates
from postwave.session import bound_batches, run_folder, share_package


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Label each document with its predicted language; documents without a language go."""
    bound_batches(spark)
    found = language("text", fit_languages(docs))["lang"]
    return docs.withColumn("lang", found).where(F.col("lang") != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays; repeated rows count once.

    Different texts with the same id, or without one, are documents of their own.
    """
    name, text_hash = F.col("doc_id"), F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg((F.min(text_hash) != F.max(text_hash)).alias("several"))
    if not shared.where("several OR doc_id IS NULL").isEmpty():
        # Ordered like the ids, those without one last. No field is null, so that names can be joined.
        name = F.struct(name.isNull().alias("missing"), F.coalesce(name, F.lit(0)).alias("id"), text_hash.alias("text_hash"))
    rows = docs.withColumn("_name", name)
    dropped = near_duplicates(rows, doc_id="_name").where(~F.col("keep")).select(F.col("doc_id").alias("_name")).distinct()
    return rows.join(dropped, "_name", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages are a good part go."""
    bound_batches(spark)
    # Whole rows take the place of ids, so rows that lack or share an id are judged for themselves.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = contamination(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("doc_id.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out until their sources meet their target weights."""
    return mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token store; returns the position, length and checksum of each document in it."""
    return stored_tokens(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the last one's result."""
    share_package(spark)
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.llm.boilerplate import remove_boilerplate
from postwave.llm.chat import format_conversations
from postwave.llm.collocations import collocations
from postwave.llm.decontamination import contamination
from postwave.llm.fingerprints import edit_sensitivity
from postwave.llm.language_id import predict_languages
from postwave.llm.mixing import mixture
from postwave.llm.near_duplicates import near_duplicates
from postwave.llm.quality import judge_quality
from postwave.llm.search import search
from postwave.llm.token_store import read_token_store, write_token_store
from postwave.llm.toxicity import judge_toxicity
from postwave.llm.warc import read_archives, write_archives
from postwave.session import bound_batches, checkpoint_root, run_folder, share_package

TOKENIZER = "word_bpe_49k.json"
#: Longest block of an archived page's records. Most pages are longer, so reading puts them together from segments.
PAGE_SEGMENT_BYTES = 2 << 10


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # Operators checkpoint, which needs the folder to be set.
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return edit_sensitivity(_table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of a group to keep."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def stored_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write documents to a new token store and return what its files hold of each document."""
    spark = docs.sparkSession
    bound_batches(spark)
    path = run_folder(spark, "token_store")
    write_token_store(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, positions and checksums of all documents, read back from a token store."""
    return stored_tokens(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of all pages, read back from web archives written for them."""
    path = run_folder(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), path, segment_bytes=PAGE_SEGMENT_BYTES)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_boilerplate(_table(spark, tables_dir, "documents"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with their roles repaired, as text for training."""
    return format_conversations(_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of all documents."""
    return predict_languages(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    return contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixture(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all documents and their toxic passages."""
    return judge_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of all documents and whether they are worth keeping."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations(_table(spark, tables_dir, "documents"))

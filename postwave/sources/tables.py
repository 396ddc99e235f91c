"""Locating and reading the input tables of a folder.

A folder holds one parquet table per input (``post_messages.parquet`` and so on).
Readers only declare scans; column pruning and filters reach the parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POST_MESSAGES = "post_messages"
RECORD_MESSAGES = "record_messages"
FEED_LINES = "feed_lines"
KEYWORD_LISTS = "keyword_lists"
ZONE_OFFSETS = "zone_offsets"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder, as a bounded DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic_table(spark: SparkSession, tables_dir: str, name: str = POST_MESSAGES,
                     topics: Iterable[str] | None = None) -> DataFrame:
    """A topic as a bounded table with the envelope columns, restricted to ``topics``.

    The topic filter is pushed into the parquet scan.
    """
    df = read_table(spark, tables_dir, name)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df

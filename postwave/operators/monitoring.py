"""Monitoring a topic: intake per minute and progress per partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.config import RECORD_KEY
from postwave.functions.json_posts import decode_json, narrow_schema, payload_text
from postwave.functions.times import event_time_from_millis, floor_to_minute
from postwave.operators.dedup import distinct_records


def intake_by_minute(records: DataFrame, distinct: Callable[[DataFrame], DataFrame] = distinct_records) -> DataFrame:
    """Per minute of arrival: messages, posts, rejects, posts without event time and the
    newest event time.

    Records are made distinct first, by ``distinct`` (streams need their own way); the per-minute sums then run as a partial
    aggregation, so a burst minute costs one partial row per task.
    """
    post = decode_json(payload_text(F.col("value")), narrow_schema(["id", "timestamp_ms"]))
    rows = records.select(
        *RECORD_KEY,
        floor_to_minute(F.col("timestamp")).alias("minute_start"),
        post.getField("id").isNotNull().alias("is_post"),
        event_time_from_millis(post.getField("timestamp_ms")).alias("event_time"))
    rows = distinct(rows)
    is_post = F.col("is_post").cast("bigint")
    return rows.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(is_post).alias("posts"),
        (F.count(F.lit(1)) - F.sum(is_post)).alias("rejects"),
        F.sum((F.col("is_post") & F.col("event_time").isNull()).cast("bigint")).alias("no_event_time"),
        F.max("event_time").alias("max_event_time"))


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, offset range and arrival-time range."""
    rows = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))

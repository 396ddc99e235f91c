"""Streaming pipelines over topic records and helpers to run them.

The transformations are the batch operators applied to a streaming DataFrame; state
is bounded by watermarks wherever the output mode allows it.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postwave.config import (BATCH_INTERVAL, POST_TOPIC, RECORD_KEY, STATE_PARTITIONS, WATERMARK_DELAY,
                             WINDOW_SIZE, WINDOW_SLIDE)
from postwave.functions.json_posts import payload_text
from postwave.operators.basic import filter_contains
from postwave.operators.posts import decode_records, post_event_time
from postwave.operators.windows import sliding_count
from postwave.session import settings
from postwave.streaming.deliveries import distinct_deliveries


def language_window_counts(records: DataFrame, evict: bool = True,
                           watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Posts per author language in sliding 7-minute windows.

    With ``evict`` (append and update output) the stream carries one event-time
    watermark: rows are expanded into their windows first and copies removed per
    (window, record), so both the copy check and the counts forget a window once the
    watermark passes its end; a late row is dropped only from windows already closed.
    Without it (complete output, or an index that keeps every window) every window is
    kept and late rows always count, however far behind they arrive.
    """
    decoded = decode_records(records.where(F.col("topic") == POST_TOPIC),
                             ["user.lang", "timestamp_ms"], keep=["timestamp"])
    rows = decoded.select(*RECORD_KEY, "timestamp", F.col("post.user.lang").alias("lang"),
                          post_event_time().alias("event_time"))
    if evict:
        windows = (rows.withWatermark("event_time", watermark)
                   .select(F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE).alias("window"),
                           *RECORD_KEY, "lang")
                   .dropDuplicates(["window", *RECORD_KEY]))
        counted = windows.groupBy("window", "lang").agg(F.count(F.lit(1)).alias("n"))
        return counted.select(F.col("window.start").alias("window_start"),
                              F.col("window.end").alias("window_end"), "lang", "n")
    return sliding_count(distinct_deliveries(rows), "event_time", ["lang"])


def posts_once_per_id(records: DataFrame, watermark: str = WATERMARK_DELAY) -> DataFrame:
    """Posts with their id and event time, repeats of an id within the watermark dropped.

    State holds each id only until the watermark passes its event time plus the delay. A
    post without an event time is placed by its arrival.
    """
    decoded = decode_records(records.where(F.col("topic") == POST_TOPIC),
                             ["id", "timestamp_ms"], keep=["timestamp"])
    rows = decoded.select(*RECORD_KEY, "timestamp", F.col("post.id").alias("id"),
                          post_event_time().alias("event_time"))
    rows = (rows.where(F.col("id").isNotNull())
            .withColumn("seen_at", F.coalesce("event_time", "timestamp")))
    return rows.withWatermark("seen_at", watermark).dropDuplicatesWithinWatermark(["id"]).drop("seen_at")


def raw_mentions(records: DataFrame, phrase: str) -> DataFrame:
    """Records whose undecoded text contains ``phrase``."""
    texts = records.select(*RECORD_KEY, payload_text().alias("value"))
    return filter_contains(texts, "value", phrase)


@contextmanager
def state_width(spark, partitions: int | None = None):
    """Start streaming queries inside this block with ``partitions`` state partitions.

    A stateful query keeps the shuffle width it started with for the life of its
    checkpoint, so the default is fixed rather than taken from the cores present at the
    start; raise it for a topic whose state outgrows it. The session's own setting is
    restored on leaving the block; running queries keep their width.
    """
    width = partitions or STATE_PARTITIONS
    with settings(spark, {"spark.sql.shuffle.partitions": str(width)}):
        yield width


def with_trigger(writer: DataStreamWriter, checkpoint: str, once: bool = False,
                 interval: str | None = None) -> DataStreamWriter:
    """Attach the checkpoint folder and a trigger: drain what is there, or run every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or BATCH_INTERVAL)


def await_finished(query: StreamingQuery, timeout_seconds: float = 3600) -> None:
    """Wait for a draining query to finish; stop it and fail if it takes too long."""
    if not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def stop_after_batches(query: StreamingQuery, batches: int, timeout_seconds: float = 600) -> None:
    """Stop a running query once it has completed at least ``batches`` micro-batches, or waits for new data."""
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive or query.status["message"] == "Waiting for data to arrive":
            break
        time.sleep(0.2)
    query.stop()


# ---------------------------------------------------------------- per-batch jobs

def each_batch(stream: DataFrame, handle, checkpoint: str, once: bool = False,
               interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` on every micro-batch, with no state carried over."""
    return with_trigger(stream.writeStream.foreachBatch(handle), checkpoint, once, interval).start()


def batch_views_writer(folder: str):
    """foreachBatch function: both views of a batch of decoded posts, each kept and shown.

    The batch is decoded once. Its posts by English users go to ``folder/english_users`` and its
    messages per follower count to ``folder/follower_counts``, both under the batch's number,
    so a batch that is run again replaces its own results. Nothing is carried over between batches.
    """
    from postwave.plans.batch_views import english_users_of, follower_counts_of

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = batch.persist()
        try:
            for name, view in (("english_users", english_users_of(posts)), ("follower_counts", follower_counts_of(posts))):
                path = f"{folder}/{name}/batch={batch_id}"
                view.write.mode("overwrite").parquet(path)
                batch.sparkSession.read.schema(view.schema).parquet(path).show()
        finally:
            posts.unpersist()

    return handle


# ---------------------------------------------------------------- delimited records

def index_records_batch(zones: DataFrame, index_folder: str, rejects_folder: str,
                        resource: str | None = None):
    """foreachBatch function: decode a batch of delimited records, upsert the valid ones
    as documents keyed by post id (the latest delivery wins) and write the rejects.

    Both outputs are keyed by the batch id, so a retried batch replaces its own output.
    """
    from postwave.config import ARRIVAL_ORDER
    from postwave.functions.delimited import FIELD_NAMES
    from postwave.operators.dedup import last_per_key
    from postwave.operators.records import as_documents, parse_records, rejected_records, valid_records
    from postwave.streaming.sinks import VERSION, index_writer

    upsert = index_writer(index_folder, ["tweetId"], resource)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_records(batch, zones, [*RECORD_KEY, "timestamp"]).persist()
        try:
            (rejected_records(parsed, RECORD_KEY).write.mode("overwrite")
             .parquet(f"{rejects_folder}/batch={batch_id}"))
            latest = last_per_key(valid_records(parsed), ["tweetId"], ARRIVAL_ORDER,
                                  [f for f in FIELD_NAMES if f != "tweetId"])
            arrived = latest.select("tweetId", F.struct(*ARRIVAL_ORDER).alias(VERSION))
            upsert(as_documents(latest).drop("doc_id").join(arrived, "tweetId"), batch_id)
        finally:
            parsed.unpersist()

    return handle


def reply_pairs_stream(records: DataFrame, zones: DataFrame,
                       max_delay: str | None = None) -> DataFrame:
    """Replies paired with their originals, both sides read from the record stream.

    Without ``max_delay`` the join keeps every record in state (exact for any delay),
    and repeated deliveries of a record are dropped first. With it, the records carry a
    watermark on their creation time, a reply must come within ``max_delay`` of the
    original, and both the copy removal and the join forget records once the watermark
    has passed them.
    """
    from postwave.operators.joins import reply_pairs
    from postwave.operators.records import parse_records, valid_records

    if not max_delay:
        # Parsed first, so that the copy check moves five narrow fields instead of payloads.
        valid = valid_records(parse_records(records, zones, RECORD_KEY)).select(
            *RECORD_KEY, "tweetId", "userId", "inReplyToStatusId", "createdAt")
        # The join remembers every record anyway, and Spark joins no stream with itself behind Python state.
        valid = valid.dropDuplicates(RECORD_KEY)
        return reply_pairs(valid, valid)
    # One watermark, on the creation time, bounds both the copy removal (copies share
    # it) and the join state.
    valid = (valid_records(parse_records(records, zones, [*RECORD_KEY, "timestamp"]))
             .withWatermark("createdAt", max_delay)
             .dropDuplicates([*RECORD_KEY, "createdAt"]))
    left = valid.alias("r")
    right = valid.alias("o")
    joined = left.join(right, F.expr(
        f"r.inReplyToStatusId = o.tweetId AND r.inReplyToStatusId <> -1 "
        f"AND r.createdAt BETWEEN o.createdAt - INTERVAL {max_delay} AND o.createdAt + INTERVAL {max_delay}"))
    return joined.select(F.col("r.tweetId").alias("reply_id"), F.col("o.tweetId").alias("original_id"),
                         F.col("r.userId").alias("reply_user_id"), F.col("o.userId").alias("original_user_id"),
                         (F.unix_seconds(F.col("r.createdAt")) - F.unix_seconds(F.col("o.createdAt")))
                         .alias("delay_seconds"))


# ---------------------------------------------------------------- monitoring

def observe_intake(records: DataFrame, name: str = "intake") -> DataFrame:
    """Attach per-trigger intake metrics to a record stream: messages and payload bytes.

    The values are computed alongside the query (no extra job) and reported in each
    trigger's progress under ``name``.
    """
    return records.observe(name, F.count(F.lit(1)).alias("messages"),
                           F.sum(F.length(F.col("value"))).alias("payload_bytes"))


def trigger_progress(query: StreamingQuery) -> list[dict]:
    """Input rows, processing rate and observed metrics of each trigger run so far."""
    return [{"batch": p.get("batchId"), "input_rows": p.get("numInputRows"),
             "input_rows_per_second": p.get("inputRowsPerSecond"),
             "processed_rows_per_second": p.get("processedRowsPerSecond"),
             "observed": p.get("observedMetrics", {})}
            for p in query.recentProgress]

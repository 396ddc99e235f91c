"""Streaming jobs replayed from a folder of topic tables.

Each function streams the ``post_messages`` table of ``tables_dir`` through the file
transport until it is drained, with checkpoints and outputs in a new folder below the
session's checkpoint root, and returns the job's final output as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postwave.config import ENVELOPE_DDL, EU_POST_TOPIC, POST_TOPIC, PREVIEW_ROWS, RECORD_KEY
from postwave.functions.json_posts import payload_text
from postwave.operators.accounts import account_directory as directory_of, account_sightings
from postwave.operators.monitoring import intake_by_minute
from postwave.plans.batch_views import english_users_of, flat_posts, follower_counts_of
from postwave.plans.feed_jobs import tracked_lines
from postwave.session import path_exists, run_folder
from postwave.sources.keywords import keyword_words
from postwave.sources.tables import (FEED_LINES, KEYWORD_LISTS, POST_MESSAGES, RECORD_MESSAGES, ZONE_OFFSETS,
                                     read_table)
from postwave.sources.zones import zone_lookup
from postwave.streaming.feed_index import feed_index_writer, read_feed_index
from postwave.streaming.deliveries import distinct_deliveries
from postwave.streaming.jobs import (await_finished, batch_views_writer, language_window_counts, posts_once_per_id,
                                     raw_mentions, reply_pairs_stream, state_width,
                                     stop_after_batches, trigger_progress, with_trigger)
from postwave.streaming.sinks import (index_writer, print_table, read_index, read_result_table, result_table_writer,
                                      topic_writer)
from postwave.streaming.sources import TopicSource, parallel_reading, topic_stream

WINDOW_KEY = ["window_start", "lang"]


def _start(spark: SparkSession, writer):
    """Start a replay with the default number of state partitions."""
    with state_width(spark):
        return writer.start()


def post_files(tables_dir: str) -> str:
    """Path pattern of the post table, which may be one file or a folder of part files."""
    return f"{tables_dir}/{POST_MESSAGES}.parquet*"


def _replay(tables_dir: str, files_per_trigger: int | None = None, folder: str | None = None) -> TopicSource:
    return TopicSource(topics=[POST_TOPIC], folder=folder or post_files(tables_dir),
                       files_per_trigger=files_per_trigger)


def language_windows_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-mode language windows: the whole result table written and printed on each trigger."""
    run = run_folder(spark, "language_windows_stream")
    counts = language_window_counts(topic_stream(spark, _replay(tables_dir)), evict=False)
    writer = print_table(counts, "complete", f"{run}/result")
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return read_result_table(spark, f"{run}/result", counts.schema)


def language_windows_append_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode language windows: each window written once, after the watermark
    passes its end; windows still open when the input ends are held back."""
    run = run_folder(spark, "language_windows_append")
    counts = language_window_counts(topic_stream(spark, _replay(tables_dir)))
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", f"{run}/result"))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return spark.read.parquet(f"{run}/result")


def language_windows_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-mode language windows: changed counts upserted each trigger, closed windows
    evicted from state. Returns the upserted table's current rows."""
    run = run_folder(spark, "language_windows_update")
    counts = language_window_counts(topic_stream(spark, _replay(tables_dir)))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        index_writer(f"{run}/result", WINDOW_KEY))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return read_index(spark, f"{run}/result")


def language_windows_to_index(spark: SparkSession, tables_dir: str,
                              resource: str | None = None) -> DataFrame:
    """Language window counts upserted into a document index, one document per window
    and language, rewritten whenever its count changes.

    Every window stays open (as in complete mode) so late posts still update their
    documents; only changed rows are written each trigger. Returns the index contents.
    """
    run = run_folder(spark, "language_windows_to_index")
    counts = language_window_counts(topic_stream(spark, _replay(tables_dir)), evict=False)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        index_writer(f"{run}/index", WINDOW_KEY, resource))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return read_index(spark, f"{run}/index")


def publish_in_arrival_order(df: DataFrame, folder: str, parts: int) -> None:
    """Copy topic records into a file transport in ``parts`` writes, oldest arrivals first.

    Each part is written after the previous one, so a file source picks the parts up in
    arrival order, as it would pick up a producer's files over time.
    """
    times = df.select(F.unix_micros("timestamp").alias("t"))
    cuts = times.agg(F.percentile_approx("t", [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    bounds = [None, *(cuts or []), None]
    for low, high in zip(bounds, bounds[1:]):
        t = F.unix_micros("timestamp")
        part = df
        if low is not None:
            part = part.where(t > F.lit(low))
        if high is not None:
            part = part.where(t <= F.lit(high))
        part.write.mode("append").parquet(folder)


def language_windows_resume(spark: SparkSession, tables_dir: str, parts: int = 4,
                            stop_after: int = 2) -> DataFrame:
    """Run the complete-mode language windows over a topic in several batches, stop the
    query partway, restart it from the same checkpoint and return the final table.

    Offsets and window state come back from the checkpoint, so the result equals one
    uninterrupted run wherever the stop falls.
    """
    run = run_folder(spark, "language_windows_resume")
    records = read_table(spark, tables_dir, POST_MESSAGES).where(F.col("topic") == POST_TOPIC)
    publish_in_arrival_order(records, f"{run}/topic", parts)

    source = _replay(tables_dir, files_per_trigger=1, folder=f"{run}/topic")
    counts = language_window_counts(topic_stream(spark, source), evict=False)

    def start(once: bool):
        writer = counts.writeStream.outputMode("complete").foreachBatch(
            result_table_writer(f"{run}/result"))
        return _start(spark, with_trigger(writer, f"{run}/checkpoint", once=once, interval="0 seconds"))

    stop_after_batches(start(once=False), stop_after)
    await_finished(start(once=True))
    return read_result_table(spark, f"{run}/result", counts.schema)


def dedup_posts_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts streamed with repeats of an id dropped while within the 7-minute watermark."""
    run = run_folder(spark, "dedup_posts_within_watermark")
    posts = posts_once_per_id(topic_stream(spark, _replay(tables_dir)))
    writer = (posts.writeStream.outputMode("append").format("parquet")
              .option("path", f"{run}/result"))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return spark.read.parquet(f"{run}/result")


def publish_tracked_feed(spark: SparkSession, tables_dir: str, folder: str, checkpoint: str) -> None:
    """Read the feed as a stream and publish its tracked posts to a topic folder until it is drained.

    Both the checkpoint and the topic's ledger keep the progress, so a restart neither loses
    nor repeats a message.
    """
    words = keyword_words(read_table(spark, tables_dir, KEYWORD_LISTS))

    def messages(lines: DataFrame) -> DataFrame:
        return tracked_lines(lines, words).select(F.col("line").alias("value"))

    schema = read_table(spark, tables_dir, FEED_LINES).schema
    lines = spark.readStream.schema(schema).parquet(f"{tables_dir}/{FEED_LINES}.parquet*")
    writer = lines.writeStream.foreachBatch(topic_writer(POST_TOPIC, "tracked-feed", messages, folder=folder))
    await_finished(_start(spark, with_trigger(writer, checkpoint, once=True)))


def tracked_feed_language_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: publish the tracked feed posts to a topic as the producer would, then
    consume that topic as a stream and count posts per language in sliding windows.

    Both ends are streams with a checkpoint of their own.
    """
    run = run_folder(spark, "tracked_feed_language_windows")
    publish_tracked_feed(spark, tables_dir, f"{run}/topic", f"{run}/publishing")
    source = TopicSource(topics=[POST_TOPIC], folder=f"{run}/topic")
    counts = language_window_counts(topic_stream(spark, source), evict=False)
    writer = counts.writeStream.outputMode("complete").foreachBatch(result_table_writer(f"{run}/result"))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return read_result_table(spark, f"{run}/result", counts.schema)


def feed_to_search_index(spark: SparkSession, tables_dir: str, resource: str | None = None) -> DataFrame:
    """The search index kept true to the feed, read as a stream: one document per post that was not deleted.

    Returns the index after the last line.
    """
    run = run_folder(spark, "feed_to_search_index")
    schema = read_table(spark, tables_dir, FEED_LINES).schema
    lines = spark.readStream.schema(schema).parquet(f"{tables_dir}/{FEED_LINES}.parquet*")
    writer = lines.writeStream.foreachBatch(feed_index_writer(f"{run}/index", resource))
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return read_feed_index(spark, f"{run}/index")


def ingest_metrics_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: messages, posts, rejects, posts without event time and the newest
    event time, counted on the stream. Prints each trigger's input rows and processing rate.
    """
    run = run_folder(spark, "ingest_metrics_by_minute")
    metrics = intake_by_minute(topic_stream(spark, _replay(tables_dir)), distinct_deliveries)
    writer = metrics.writeStream.outputMode("complete").foreachBatch(result_table_writer(f"{run}/result"))
    query = _start(spark, with_trigger(writer, f"{run}/checkpoint", once=True))
    await_finished(query)
    for progress in trigger_progress(query):
        print(progress)
    return read_result_table(spark, f"{run}/result", metrics.schema)


# ---------------------------------------------------------------- records as they arrive

def _kept(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append a stream's rows to a new table until its source is drained; returns the table."""
    run = run_folder(spark, name)
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{run}/result")
    await_finished(_start(spark, with_trigger(writer, f"{run}/checkpoint", once=True)))
    return spark.read.schema(rows.schema).parquet(f"{run}/result")


def _in_batches(spark: SparkSession, handle, rows: DataFrame, checkpoint: str) -> None:
    """Give a stream's rows to a foreachBatch function every 3 seconds until the source is drained."""
    query = _start(spark, with_trigger(rows.writeStream.outputMode("append").foreachBatch(handle), checkpoint))
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _print_values(batch: DataFrame) -> None:
    """Print each row's ``value`` on the workers."""
    batch.foreach(lambda row: print(row["value"]))


def _printed(spark: SparkSession, name: str, rows: DataFrame, show=_print_values) -> DataFrame:
    """Show a stream's rows in 3-second batches until the source is drained.

    Every batch is kept under its number before it is shown, so a batch that is run again
    replaces itself. Returns all rows.
    """
    run = run_folder(spark, name)

    def keep_and_show(batch: DataFrame, batch_id: int) -> None:
        path = f"{run}/result/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        show(batch.sparkSession.read.schema(batch.schema).parquet(path))

    _in_batches(spark, keep_and_show, rows, f"{run}/checkpoint")
    return _batches(spark, f"{run}/result", rows.schema)


def _batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows kept in a folder of batches; none if there was no batch."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def ai_mentions_stream(spark: SparkSession, tables_dir: str, readers: int = 4,
                       preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Raw messages mentioning 'Artificial Intelligence', read by ``readers`` parallel
    tasks from the earliest record, with at most ``preview_rows`` of them shown per
    3-second batch. Returns every match.
    """
    source = TopicSource(topics=[POST_TOPIC], folder=post_files(tables_dir), readers=readers, starting_offsets="earliest")
    mentions = distinct_deliveries(raw_mentions(topic_stream(spark, source), "Artificial Intelligence"))
    with parallel_reading(spark, readers):
        return _printed(spark, "ai_mentions_stream", mentions, lambda batch: batch.limit(preview_rows).show(truncate=80))


def _batch_views(spark: SparkSession, tables_dir: str) -> str:
    """Keep and show both views of every 3-second batch of posts; returns the folder of the views."""
    run = run_folder(spark, "batch_views")
    posts = distinct_deliveries(flat_posts(topic_stream(spark, _replay(tables_dir))))
    _in_batches(spark, batch_views_writer(run), posts, f"{run}/checkpoint")
    return run


def batch_english_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose author language contains 'en', found and shown batch by batch."""
    schema = english_users_of(flat_posts(read_table(spark, tables_dir, POST_MESSAGES))).schema
    return _batches(spark, f"{_batch_views(spark, tables_dir)}/english_users", schema)


def batch_count_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per exact follower count in each 3 seconds of arrival, counted and shown batch by batch.

    A replay can read one interval in several batches; their counts are added up here.
    """
    schema = follower_counts_of(flat_posts(read_table(spark, tables_dir, POST_MESSAGES))).schema
    counts = _batches(spark, f"{_batch_views(spark, tables_dir)}/follower_counts", schema)
    return counts.groupBy("batch_start", "followers_count").agg(F.sum("n").alias("n"))


def topic_source(spark: SparkSession, tables_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """One topic read as a stream from its earliest record, envelope columns unchanged."""
    source = TopicSource(topics=[topic], folder=post_files(tables_dir), starting_offsets="earliest")
    return _kept(spark, "topic_source", distinct_deliveries(topic_stream(spark, source)))


def topic_source_parallel(spark: SparkSession, tables_dir: str,
                          topics: tuple[str, ...] = (POST_TOPIC, EU_POST_TOPIC), readers: int = 4,
                          starting_offsets: str = "earliest") -> DataFrame:
    """Several topics read as one stream by at least ``readers`` parallel tasks, each record once."""
    source = TopicSource(topics=list(topics), folder=post_files(tables_dir), readers=readers,
                         starting_offsets=starting_offsets)
    with parallel_reading(spark, readers):
        return _kept(spark, "topic_source_parallel", distinct_deliveries(topic_stream(spark, source)))


def print_every_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the post topic printed once on the workers, batch by batch."""
    texts = topic_stream(spark, _replay(tables_dir)).select(*RECORD_KEY, payload_text().alias("value"))
    return _printed(spark, "print_every_message", distinct_deliveries(texts))


def big_data_raw_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose undecoded text contains 'big data', printed on the workers batch by batch."""
    found = raw_mentions(topic_stream(spark, _replay(tables_dir)), "big data")
    return _printed(spark, "big_data_raw_mentions", distinct_deliveries(found))


def reply_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies paired with the posts they answer, both sides read from the record stream."""
    records = spark.readStream.schema(ENVELOPE_DDL).parquet(f"{tables_dir}/{RECORD_MESSAGES}.parquet*")
    zones = zone_lookup(read_table(spark, tables_dir, ZONE_OFFSETS))
    return _kept(spark, "reply_join", reply_pairs_stream(records, zones))


def account_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All authors of the JSON and the delimited topics with their newest known profile.

    One stream reads both topics and keeps what each post tells of its author. The output's own log and the
    checkpoint let a restart lose and repeat nothing; the directory is merged from what is kept.
    """
    posts, records = (spark.readStream.schema(ENVELOPE_DDL).parquet(f"{tables_dir}/{name}.parquet*")
                      for name in (POST_MESSAGES, RECORD_MESSAGES))
    zones = zone_lookup(read_table(spark, tables_dir, ZONE_OFFSETS))
    return directory_of(_kept(spark, "account_directory", account_sightings(posts, records, zones)))

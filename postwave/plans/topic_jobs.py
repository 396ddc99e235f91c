"""Jobs over the JSON post topic (``post_messages``).

Each job reads the topic as a table, decodes only the JSON fields it needs inside the
scan stage, then removes copies of the same record (same topic, partition and offset)
with a shuffle that carries decoded fields rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.config import (ARRIVAL_ORDER, BATCH_INTERVAL_SECONDS, EU_POST_TOPIC,
                             POST_TOPIC, PREVIEW_ROWS, RECORD_KEY)
from postwave.functions.json_posts import payload_text
from postwave.operators.basic import (count_by, filter_contains, filter_greater_than, min_max,
                                      select_field)
from postwave.operators.dedup import distinct_records, first_per_key
from postwave.operators.lateness import behind_watermark
from postwave.operators.monitoring import partition_progress
from postwave.operators.posts import (clean_post_json, decode_records, flatten_post,
                                      post_event_time, with_reject_reason)
from postwave.operators.tracking import matched_keywords, posts_per_keyword, suggested_keywords, tracked_rows
from postwave.operators.windows import sliding_count
from postwave.sources.keywords import keyword_words
from postwave.sources.tables import (KEYWORD_LISTS, POST_MESSAGES, RECORD_MESSAGES,
                                     read_table, read_topic_table)


def post_records(spark: SparkSession, tables_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """The post topic as a table of envelope rows (copies not yet removed)."""
    return read_topic_table(spark, tables_dir, POST_MESSAGES, [topic])


def _decoded(spark, tables_dir, paths, keep=None) -> DataFrame:
    return decode_records(post_records(spark, tables_dir), paths, keep)


def _distinct_fields(spark, tables_dir, columns: dict[str, str]) -> DataFrame:
    """One row per record: its key and the decoded fields ``{name: path}``."""
    df = _decoded(spark, tables_dir, list(columns.values()))
    return distinct_records(df.select(*RECORD_KEY, *[F.col(f"post.{p}").alias(n)
                                                     for n, p in columns.items()]))


# ---------------------------------------------------------------- sources and payloads

def topic_source(spark: SparkSession, tables_dir: str, topic: str = POST_TOPIC) -> DataFrame:
    """All envelope columns of one topic, one row per record, bytes unchanged."""
    return distinct_records(read_topic_table(spark, tables_dir, POST_MESSAGES, [topic]))


def topic_source_parallel(spark: SparkSession, tables_dir: str,
                          topics: tuple[str, ...] = (POST_TOPIC, EU_POST_TOPIC),
                          readers: int = 4) -> DataFrame:
    """Several topics read by ``readers`` parallel consumers of one group.

    Copies are combined inside each scan task, then records are hash-distributed by
    their key over ``readers`` tasks, so each record is delivered by exactly
    one reader, once, whatever the reader count.
    """
    df = read_topic_table(spark, tables_dir, POST_MESSAGES, topics)
    return _spread(distinct_records(df), readers)


def _spread(df: DataFrame, readers: int) -> DataFrame:
    """Hash-distribute records over exactly ``readers`` tasks."""
    return df.repartition(readers, *RECORD_KEY)


def payload_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the post topic with its payload as UTF-8 text, unchanged."""
    df = post_records(spark, tables_dir)
    return distinct_records(df.select(*RECORD_KEY, payload_text().alias("value")))


def union_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON post topics and the delimited record topic merged as text payloads."""
    posts = read_table(spark, tables_dir, POST_MESSAGES)
    records = read_table(spark, tables_dir, RECORD_MESSAGES)
    both = posts.select(*RECORD_KEY, "value").unionByName(records.select(*RECORD_KEY, "value"))
    return distinct_records(both.select(*RECORD_KEY, payload_text().alias("value")))


def raw_mentions(spark: SparkSession, tables_dir: str, phrase: str,
                 readers: int | None = None) -> DataFrame:
    """Records whose undecoded payload text contains ``phrase`` (case-sensitive)."""
    texts = post_records(spark, tables_dir).select(*RECORD_KEY, payload_text().alias("value"))
    found = distinct_records(filter_contains(texts, "value", phrase))
    return _spread(found, readers) if readers else found


def big_data_raw_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose raw payload text contains 'big data', before any decoding."""
    return raw_mentions(spark, tables_dir, "big data")


def ai_mentions(spark: SparkSession, tables_dir: str, readers: int = 4) -> DataFrame:
    """Raw messages mentioning 'Artificial Intelligence', read by parallel readers."""
    return raw_mentions(spark, tables_dir, "Artificial Intelligence", readers)


# ---------------------------------------------------------------- decoding

def decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded under the fixed post schema, flattened."""
    df = _decoded(spark, tables_dir, None)
    return distinct_records(df.select(*RECORD_KEY, *flatten_post()))


def with_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's post id and event time (epoch milliseconds truncated to seconds)."""
    df = _decoded(spark, tables_dir, ["id", "timestamp_ms"])
    return distinct_records(df.select(*RECORD_KEY, F.col("post.id").alias("id"),
                                      post_event_time().alias("event_time")))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's created_at text and the instant it names (offset dates only)."""
    from postwave.functions.times import parse_offset_date
    df = _distinct_fields(spark, tables_dir, {"created_at": "created_at"})
    return df.select(*RECORD_KEY, "created_at",
                     parse_offset_date(F.col("created_at")).alias("created_at_ts"))


def quarantine_undecodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that do not decode to a post, with their text and the first reason."""
    df = post_records(spark, tables_dir).select(*RECORD_KEY, payload_text().alias("value"))
    judged = with_reject_reason(df).select(*RECORD_KEY, "reason", "value")
    return distinct_records(judged.where(F.col("reason").isNotNull()))


def republish_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts re-encoded as compact JSON under the fixed schema, ready for a clean topic."""
    df = _decoded(spark, tables_dir, None)
    posts = df.where(F.col("post.id").isNotNull()).select(
        *RECORD_KEY, F.col("post.id").alias("id"), clean_post_json(F.col("post")).alias("value"))
    return distinct_records(posts)


# ---------------------------------------------------------------- filters and counts

def english_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose author language contains 'en' ('en', 'en-gb', ...)."""
    df = _distinct_fields(spark, tables_dir, {"id": "id", "user_id": "user.id",
                                              "lang": "user.lang", "text": "text"})
    return filter_contains(df, "lang", "en")


def big_data_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded text of every post containing 'big data' (case-sensitive)."""
    df = _distinct_fields(spark, tables_dir, {"text": "text"})
    return select_field(filter_contains(df, "text", "big data"), "text")


def count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per author language, null its own group."""
    df = _distinct_fields(spark, tables_dir, {"lang": "user.lang"})
    return count_by(df, "lang")


def count_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact author follower count, null its own group."""
    df = _distinct_fields(spark, tables_dir, {"followers_count": "user.followers_count"})
    return count_by(df, "followers_count")


def count_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per author id: the heavy posters that skew every per-key job."""
    df = _distinct_fields(spark, tables_dir, {"user_id": "user.id"})
    return count_by(df, "user_id")


def count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per posting client (the source field as written, HTML included)."""
    df = _distinct_fields(spark, tables_dir, {"source": "source"})
    return count_by(df, "source")


def followers_over_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower count of every post whose author has more than 100 followers."""
    df = _distinct_fields(spark, tables_dir, {"followers_count": "user.followers_count"})
    return select_field(filter_greater_than(df, "followers_count", 100), "followers_count")


def followers_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest follower count; copies cannot change a min or max, so no dedup."""
    df = _decoded(spark, tables_dir, ["user.followers_count"])
    return min_max(df, F.col("post.user.followers_count"), "min_followers", "max_followers")


# ---------------------------------------------------------------- windows and dedup

def language_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author language in 7-minute windows sliding every 3 minutes."""
    df = _decoded(spark, tables_dir, ["user.lang", "timestamp_ms"])
    rows = distinct_records(df.select(*RECORD_KEY, F.col("post.user.lang").alias("lang"),
                                      post_event_time().alias("event_time")))
    return sliding_count(rows, "event_time", ["lang"])


def _first_deliveries(spark, tables_dir, extra: dict[str, str]) -> DataFrame:
    """One row per post id: the delivery with the smallest (timestamp, partition, offset).

    Copies of a record are identical, so they cannot change which delivery is first
    and need no separate pass.
    """
    df = _decoded(spark, tables_dir, ["id", "timestamp_ms", *extra.values()], keep=["timestamp"])
    rows = df.where(F.col("post.id").isNotNull()).select(
        F.col("post.id").alias("id"), *ARRIVAL_ORDER, "topic",
        post_event_time().alias("event_time"),
        *[F.col(f"post.{p}").alias(n) for n, p in extra.items()])
    return first_per_key(rows, ["id"], ARRIVAL_ORDER, ["topic", "event_time", *extra])


def dedup_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its first delivery by (timestamp, partition, offset)."""
    firsts = _first_deliveries(spark, tables_dir, {})
    return firsts.select("id", "topic", "partition", "offset", "event_time")


def dedup_language_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language windows counted over the first delivery of each post id only."""
    firsts = _first_deliveries(spark, tables_dir, {"lang": "user.lang"})
    return sliding_count(firsts, "event_time", ["lang"])


def late_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose event time is older than the newest earlier event time minus 7 minutes."""
    df = _decoded(spark, tables_dir, ["id", "timestamp_ms"], keep=["timestamp"])
    rows = distinct_records(df.select(*RECORD_KEY, "timestamp", F.col("post.id").alias("id"),
                                      post_event_time().alias("event_time")))
    late = behind_watermark(rows, [*ARRIVAL_ORDER, "topic"])
    return late.select("topic", "partition", "offset", "id", "event_time", "watermark",
                       "lateness_seconds")


# ---------------------------------------------------------------- monitoring

def topic_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct records, offset range and arrival-time range,
    to check a restart for gaps and repeats."""
    return partition_progress(read_table(spark, tables_dir, POST_MESSAGES))


# ---------------------------------------------------------------- per-batch replays

def _batch_start(ts_col: str = "timestamp"):
    seconds = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(BATCH_INTERVAL_SECONDS)))


def batch_preview(spark: SparkSession, tables_dir: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` messages (by arrival) of each 3-second batch.

    A top-k per batch: Spark limits each batch to ``rows`` inside every task before the
    shuffle, so a burst batch moves at most ``rows`` rows per task.
    """
    from pyspark.sql import Window
    df = post_records(spark, tables_dir)
    msgs = distinct_records(df.select(*RECORD_KEY, "timestamp", payload_text().alias("value")))
    msgs = msgs.withColumn("batch_start", _batch_start())
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy(*ARRIVAL_ORDER, "topic"))
    return (msgs.withColumn("_rank", rank).where(F.col("_rank") <= rows)
            .select("batch_start", *RECORD_KEY, "value"))


# ---------------------------------------------------------------- tracked hashtags

def _keywords(spark, tables_dir) -> DataFrame:
    return keyword_words(read_table(spark, tables_dir, KEYWORD_LISTS))


def track_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts carrying a tracked hashtag, each once, with the sorted keywords matched."""
    posts = distinct_records(_decoded(spark, tables_dir, ["id", "text"]).select(
        *RECORD_KEY, F.col("post.id").alias("id"), F.col("post.text").alias("text")))
    return matched_keywords(posts, _keywords(spark, tables_dir), RECORD_KEY, carry=["id"])


def tracked_posts_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per tracked keyword, a record counting once for each keyword it carries."""
    posts = _distinct_fields(spark, tables_dir, {"text": "text"})
    return posts_per_keyword(posts, _keywords(spark, tables_dir), RECORD_KEY)


def keyword_language_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language windows over the records that carry a tracked hashtag."""
    df = _decoded(spark, tables_dir, ["text", "user.lang", "timestamp_ms"])
    posts = distinct_records(df.select(*RECORD_KEY, F.col("post.text").alias("text"),
                                       F.col("post.user.lang").alias("lang"),
                                       post_event_time().alias("event_time")))
    kept = tracked_rows(posts, _keywords(spark, tables_dir), RECORD_KEY,
                        carry=["lang", "event_time"])
    return sliding_count(kept, "event_time", ["lang"])


def write_clean_and_quarantined(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Publish every decoded post (a JSON object with an integer id) as compact JSON to a
    clean topic folder (``out_dir/clean_topic``) and write the records that fail the
    quarantine checks, with their reason, to ``out_dir/quarantine``, decoding each
    record once. A post with an ill-typed field is published with that field null and
    also quarantined, so the bad value can be traced."""
    from postwave.config import CLEAN_POST_TOPIC
    from postwave.functions.json_posts import POST_SCHEMA, decode_json
    from postwave.streaming.sinks import publish_batch

    texts = distinct_records(post_records(spark, tables_dir).select(
        *RECORD_KEY, payload_text().alias("value")))
    judged = with_reject_reason(texts).select(
        *RECORD_KEY, "value", "reason", decode_json(F.col("value"), POST_SCHEMA).alias("post")).persist()
    try:
        judged.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "value") \
            .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        clean = judged.where(F.col("post.id").isNotNull())
        publish_batch(clean.select(clean_post_json(F.col("post")).alias("value")),
                      CLEAN_POST_TOPIC, folder=f"{out_dir}/clean_topic")
    finally:
        judged.unpersist()


# ---------------------------------------------------------------- trend reports

TOP_HASHTAGS = 5


def top_hashtags_per_window(spark: SparkSession, tables_dir: str, top: int = TOP_HASHTAGS) -> DataFrame:
    """The ``top`` most used hashtags of each 7-minute sliding window.

    A post counts once per distinct tag it carries. Ties are broken by the tag, so the
    report is deterministic. Counting is a partial aggregation (a tag used by a third
    of all posts still moves one row per task), and the top-k is cut inside each task
    before the shuffle by window.
    """
    from pyspark.sql import Window

    from postwave.config import WINDOW_SIZE, WINDOW_SLIDE
    from postwave.functions.hashtags import hashtags

    df = _decoded(spark, tables_dir, ["text", "timestamp_ms"])
    posts = distinct_records(df.select(*RECORD_KEY, F.col("post.text").alias("text"),
                                       post_event_time().alias("event_time")))
    tags = posts.where(F.col("event_time").isNotNull()).select(
        "event_time", F.explode(F.array_distinct(hashtags(F.col("text")))).alias("hashtag"))
    counted = (tags.groupBy(F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE).alias("window"), "hashtag")
               .agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("n"), F.asc("hashtag")))
    ranked = counted.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select(F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "hashtag", "n", "rank")


def account_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per author and UTC day of event time, with the first and last event time.

    Shows the heavy-tailed activity (and the bot account) per day; the per-(day,
    author) counts combine inside each task before the shuffle.
    """
    df = _decoded(spark, tables_dir, ["user.id", "timestamp_ms"])
    posts = distinct_records(df.select(*RECORD_KEY, F.col("post.user.id").alias("user_id"),
                                       post_event_time().alias("event_time")))
    timed = posts.where(F.col("event_time").isNotNull())
    seconds = F.unix_seconds("event_time")
    day = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(86400)))
    return timed.groupBy(day.alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def keyword_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that are not tracked yet but appear in posts together with tracked ones."""
    posts = _decoded(spark, tables_dir, ["id", "text"]).select("post.id", "post.text").where("id IS NOT NULL")
    return suggested_keywords(posts, keyword_words(read_table(spark, tables_dir, KEYWORD_LISTS)))

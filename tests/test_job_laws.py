"""Laws every job result must satisfy, on the small tables and on the odd ones."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postwave.functions.json_posts import POST_SCHEMA
from postwave.operators.posts import with_reject_reason
from postwave.plans import record_jobs, stream_jobs, topic_jobs
from tests.conftest import data_root

SCALES = ["sf0.001", "odd"]


def folder(scale):
    return os.path.join(data_root(), scale)


def distinct_tweets(spark, scale):
    return (spark.read.parquet(os.path.join(folder(scale), "post_messages.parquet"))
            .where("topic = 'tweets'").select("topic", "partition", "offset").distinct().count())


@pytest.mark.parametrize("scale", SCALES)
def test_counts_sum_to_the_number_of_messages(spark, scale):
    messages = distinct_tweets(spark, scale)
    for job in (topic_jobs.count_by_language, topic_jobs.count_by_followers,
                topic_jobs.count_by_user, topic_jobs.count_by_source):
        assert job(spark, folder(scale)).agg(F.sum("n")).first()[0] == messages


@pytest.mark.parametrize("scale", SCALES)
def test_windows_hold_each_timed_message_two_or_three_times(spark, scale):
    timed = topic_jobs.with_event_time(spark, folder(scale)).where("event_time IS NOT NULL").count()
    total = topic_jobs.language_windows(spark, folder(scale)).agg(F.sum("n")).first()[0]
    assert 2 * timed <= total <= 3 * timed


@pytest.mark.parametrize("scale", SCALES)
def test_valid_and_rejected_records_cover_every_record_once(spark, scale):
    keys = ["topic", "partition", "offset"]
    valid = record_jobs.decode_delimited(spark, folder(scale)).select(*keys)
    rejected = record_jobs.delimited_record_rejects(spark, folder(scale)).select(*keys)
    all_records = (spark.read.parquet(os.path.join(folder(scale), "record_messages.parquet"))
                   .select(*keys).distinct())
    both = valid.unionByName(rejected)
    assert both.count() == all_records.count() == both.distinct().count()
    assert both.exceptAll(all_records).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_republished_json_decodes_back_to_the_post(spark, scale):
    keys = ["topic", "partition", "offset"]
    again = (topic_jobs.republish_clean_posts(spark, folder(scale))
             .select(*keys, F.from_json("value", POST_SCHEMA).alias("post")))
    direct = (spark.read.parquet(os.path.join(folder(scale), "post_messages.parquet"))
              .where("topic = 'tweets'")
              .select(*keys, F.from_json(F.col("value").cast("string"), POST_SCHEMA,
                                         {"allowSingleQuotes": "false"}).alias("post"))
              .where("post.id IS NOT NULL").distinct())
    assert again.exceptAll(direct).count() == 0 and direct.exceptAll(again).count() == 0


def test_batch_preview_keeps_the_first_ten_arrivals_of_each_batch(spark):
    scale = folder("sf0.01")
    got = Counter((r["batch_start"], r["partition"], r["offset"])
                  for r in topic_jobs.batch_preview(spark, scale).collect())
    rows = (spark.read.parquet(os.path.join(scale, "post_messages.parquet")).where("topic = 'tweets'")
            .select("partition", "offset", "timestamp",
                    F.timestamp_seconds(F.unix_seconds("timestamp") - F.unix_seconds("timestamp") % 3)
                    .alias("batch_start")).distinct().collect())
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_start"], []).append(r)
    expected = Counter()
    for start, members in by_batch.items():
        for r in sorted(members, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))[:10]:
            expected[(start, r["partition"], r["offset"])] += 1
    assert got == expected


def test_post_ids_are_unique_after_dedup_within_the_watermark(spark):
    df = stream_jobs.dedup_posts_within_watermark(spark, folder("odd"))
    ids = [r["id"] for r in df.collect()]
    assert len(ids) == len(set(ids)) > 0


def test_reject_reasons_for_odd_payloads(spark):
    # Payloads made up for the test.
    cases = [
        (None, "empty"), ("", "empty"), (" \t\r\n", "empty"),
        ('{"id": 1, "text": "abc', "malformed"), ("1 !& text !& 0", "malformed"), ("[1, 2]", "malformed"),
        ('{"delete": {"status": {"id": 5}}}', "not_a_post"), ('{"id": "5", "timestamp_ms": "1"}', "not_a_post"),
        ('{"id": 1.5, "timestamp_ms": "1"}', "not_a_post"),
        ('{"id": 5, "timestamp_ms": "17", "user": {"followers_count": 3000000000}}', "bad_field"),
        ('{"id": 5, "timestamp_ms": "17", "user": {"id": "9"}}', "bad_field"),
        ('{"id": 5, "timestamp_ms": "1.77e12"}', "bad_field"),
        ('{"id": 5}', "bad_field"),
        ('{"id": 5, "timestamp_ms": "17", "user": {"id": 9, "followers_count": null}}', None),
        ('{"id": 5, "timestamp_ms": "1772409630000", "text": "ok"}', None),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = [r["reason"] for r in with_reject_reason(df, "v").orderBy("i").collect()]
    assert got == [reason for _, reason in cases]

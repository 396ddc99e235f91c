"""Streaming runs over a file transport fed one file per micro-batch."""

import json
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postwave.config import ENVELOPE_DDL
from postwave.streaming.jobs import language_window_counts, with_trigger

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Five micro-batches of (post id, event time, language); the fourth holds a row that is
# too late, one late but inside open windows, and a new delivery of an earlier post.
BATCHES = [
    [(1, "00:00:30", "en"), (2, "00:01:00", "en"), (3, "00:03:00", "fr")],
    [(4, "00:20:00", "en")],
    [(5, "00:21:00", "en")],
    [(6, "00:02:00", "en"), (7, "00:13:30", "fr"), (4, "00:20:00", "en")],
    [(8, "00:40:00", "de")],
]


def _millis(clock: str) -> int:
    h, m, s = (int(x) for x in clock.split(":"))
    return int((DAY + timedelta(hours=h, minutes=m, seconds=s)).timestamp() * 1000)


def _publish_batches(spark, folder):
    offset = 0
    for number, batch in enumerate(BATCHES):
        rows = []
        for post_id, clock, lang in batch:
            # Posts made up for the test.
            value = json.dumps({"id": post_id, "timestamp_ms": str(_millis(clock)), "user": {"lang": lang}})
            arrival = DAY + timedelta(hours=1, minutes=number)
            rows.append((None, value.encode(), "tweets", 0, offset, arrival, 0))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE_DDL).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # one file per batch, picked up in write order


def _window_rows(df):
    return sorted((r["window_start"].strftime("%H:%M"), r["lang"], r["n"]) for r in df.collect())


def test_accounts_from_two_streams_equal_those_of_the_tables(spark):
    from postwave.operators.accounts import account_directory, account_sightings
    from postwave.plans import stream_jobs
    from postwave.sources.tables import read_table
    from postwave.sources.zones import zone_lookup
    from tests.compare import spark_rows
    from tests.conftest import tables

    posts, records, zones = (read_table(spark, tables("odd"), name) for name in ("post_messages", "record_messages", "zone_offsets"))
    expected = account_directory(account_sightings(posts, records, zone_lookup(zones)))
    assert spark_rows(stream_jobs.account_directory(spark, tables("odd"))) == spark_rows(expected)

"""Operators checked against brute-force versions on rows built here."""

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F
from postwave.operators.dedup import first_per_key, last_per_key
from postwave.operators.lateness import behind_watermark

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_late_rows_match_a_sequential_scan(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        arrival = rng.randrange(0, 4000)          # many equal arrival times
        lag = rng.choice([0, 1, 2, 30, 600, 1200, 5000]) if rng.random() < 0.9 else None
        event = None if lag is None else arrival - lag
        rows.append((rng.randrange(3), i, arrival, event))
    df = spark.createDataFrame(rows, "partition int, offset bigint, arrival bigint, event bigint").select(
        "partition", "offset", F.timestamp_seconds("arrival").alias("timestamp"),
        F.timestamp_seconds("event").alias("event_time"))
    got = {(r["partition"], r["offset"]): r["lateness_seconds"]
           for r in behind_watermark(df, ["timestamp", "partition", "offset"], partitions=5).collect()}

    expected, newest = {}, None
    for part, offset, arrival, event in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if event is not None and newest is not None and event < newest - 420:
            expected[(part, offset)] = newest - 420 - event
        if event is not None:
            newest = event if newest is None else max(newest, event)
    assert got == expected


def test_first_and_last_per_key_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(("hot" if rng.random() < 0.4 else f"k{rng.randrange(50)}"), rng.randrange(100),
             rng.randrange(5), i, f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, ts int, part int, off int, payload string")
    firsts = {r["key"]: r["payload"] for r in
              first_per_key(df, ["key"], ["ts", "part", "off"], ["payload"]).collect()}
    lasts = {r["key"]: r["payload"] for r in
             last_per_key(df, ["key"], ["ts", "part", "off"], ["payload"]).collect()}
    by_key = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    assert firsts == {k: min(v, key=lambda r: r[1:4])[4] for k, v in by_key.items()}
    assert lasts == {k: max(v, key=lambda r: r[1:4])[4] for k, v in by_key.items()}


def _zones(spark):
    return spark.createDataFrame([("UTC", 0), ("CET", 60), ("EST", -300)],
                                 "zone_name string, utc_offset_minutes int")


def test_lookups_are_broadcast_only_when_small(spark):
    from postwave.operators.basic import bounded_broadcast

    small = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    big = spark.range(50).selectExpr("CAST(id AS STRING) AS k", "CAST(id AS INT) AS v")
    facts = spark.range(200).selectExpr("CAST(id % 60 AS STRING) AS k")

    def plan(lookup):
        import contextlib
        import io
        text = io.StringIO()
        with contextlib.redirect_stdout(text):
            facts.join(lookup, "k").explain(extended=True)
        return text.getvalue().split("== Physical Plan ==")[0]

    assert "broadcast" in plan(bounded_broadcast(small, max_rows=10)).lower()
    assert "broadcast" not in plan(bounded_broadcast(big, max_rows=10)).lower()
    assert "broadcast" not in plan(bounded_broadcast(small, max_rows=10, max_bytes=5)).lower()

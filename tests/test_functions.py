"""Column expressions on small rows built here, odd cases included."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from postwave.functions.json_posts import POST_SCHEMA, decode_json, first_member, is_blank, is_json_object
from postwave.functions.times import (event_time_from_millis, floor_to_minute, parse_offset_date,
                                      utc_text, zone_date_parts)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def as_utc(values):
    return [None if v is None else v.replace(tzinfo=timezone.utc) for v in values]


def test_event_time_truncates_and_rejects_unusable_text(spark):
    values = ["1704067230999", "abc", "9223372036854775807", "", "-5", "1.77e12",
              "253402300799999", "253402300800000", "00017", "123\n", None, " 1704067230999"]
    got = as_utc(one_column(spark, values, event_time_from_millis))
    assert got == [utc(2024, 1, 1, 0, 0, 30), None, None, None, None, None,
                   utc(9999, 12, 31, 23, 59, 59), None, utc(1970, 1, 1), None, None, None]


def test_offset_dates_parse_and_zone_names_do_not(spark):
    values = ["Wed Oct 10 20:19:24 +0200 2018", "Wed Oct 10 20:19:24 UTC 2018",
              "Mon Feb 30 00:00:00 +0000 2026", "Mon Mar 02 00:00:30 -0130 2026",
              "Mon Mar  2 00:00:30 +0000 2026", "mon mar 02 00:00:30 +0000 2026", None]
    got = as_utc(one_column(spark, values, parse_offset_date))
    assert got == [utc(2018, 10, 10, 18, 19, 24), None, None, utc(2026, 3, 2, 1, 30, 30),
                   None, None, None]


def test_zone_dates_split_into_wall_time_and_zone(spark):
    df = spark.createDataFrame([("Mon Mar 02 10:00:30 CET 2026",), ("Mon Mar 02 10:00:30 +0100 2026",),
                                ("Tue Feb 29 10:00:30 UTC 2026",)], "x string")
    wall, zone = zone_date_parts(F.col("x"))
    rows = df.select(wall.alias("w"), zone.alias("z")).collect()
    assert rows[0]["w"].replace(tzinfo=timezone.utc) == utc(2026, 3, 2, 10, 0, 30)
    assert rows[0]["z"] == "CET"
    assert rows[1]["z"] == "+0100"
    assert rows[2]["w"] is None and rows[2]["z"] is None


def test_utc_text_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(1772409630,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(utc_text(F.col("t"), "MMMM dd yyyy, HH:mm:ss.SSS"),
                         F.unix_seconds(floor_to_minute(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text[0] == "March 02 2026, 00:00:30.000"
    assert text[1] == 1772409600


def test_json_decoding_keeps_good_fields_and_nulls_bad_ones(spark):
    # Posts made up for the test, covering the ill-fitting shapes a topic carries.
    values = [
        '{"id":1,"user":{"followers_count":3000000000,"lang":"en"}}',
        '{"id":"4","text":"t","timestamp_ms":17}',
        '{"id":2,"entities":{"hashtags":[{"text":"ai","indices":[0,3]},"x"]}}',
        '{"id":3,"text":"abc',
        "{'id':5}",
        "",
        None,
        '[{"id":6}]',
        '{"delete":{"status":{"id":7}}}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(decode_json(F.col("v"), POST_SCHEMA).alias("p")).collect()
    p = [r["p"] for r in rows]
    assert p[0]["id"] == 1 and p[0]["user"]["followers_count"] is None and p[0]["user"]["lang"] == "en"
    assert p[1]["id"] is None and p[1]["text"] == "t" and p[1]["timestamp_ms"] == "17"
    assert p[2]["entities"]["hashtags"] == ['{"text":"ai","indices":[0,3]}', "x"]
    for i in (3, 4, 7, 8):
        assert p[i] is None or all(v is None for v in p[i].asDict().values())
    assert p[5] is None and p[6] is None


def test_object_checks(spark):
    values = ['{"a":1}', '{"delete":{}}', "[1]", "123", '{"a":', "  ", "", None, "{}"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(is_json_object(F.col("v")), first_member(F.col("v")), is_blank(F.col("v"))).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, False, False, False, True]
    assert [r[1] for r in rows] == ["a", "delete", None, None, None, None, None, None, None]
    assert [r[2] for r in rows] == [False, False, False, False, False, True, True, True, False]


def test_utc_text_of_a_wall_time_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.sql("SELECT timestamp_seconds(1772935380) AS t").select(
            utc_text(F.col("t"), "yyyy-MM-dd HH:mm:ss").alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2026-03-08 02:03:00"


def test_impossible_clock_times_and_offsets_are_no_dates(spark):
    texts = ["Mon Mar 02 00:00:60 +0000 2026", "Mon Mar 02 00:00:30 +0099 2026", "Mon Mar 02 24:00:30 +0000 2026"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(parse_offset_date(F.col("t")).alias("t"))
    assert [r["t"] for r in rows.collect()] == [None] * 3

"""Payloads that are nearly, but not exactly, one JSON post; all made up for these tests."""

import pytest
from pyspark.sql import functions as F

from postwave.functions.json_posts import decode_json
from postwave.operators.posts import with_reject_reason

# payload, kind as a feed line, reason for being rejected as a message
PAYLOADS = [
    ('{"id":3,"timestamp_ms":"17"}', "post", None),
    (' {"id":3,"timestamp_ms":"17"}\r\n', "post", None),
    ('{"id":3,"id":4,"timestamp_ms":"17"}', "post", None),
    ('{"id":3} trailing', "broken", "malformed"),
    ('{"id":3}{', "broken", "malformed"),
    ('{"id":3},{"id":4}', "broken", "malformed"),
    ('{"id":3},"x":1', "broken", "malformed"),
    ("{'id':4}", "broken", "malformed"),
    ('{"delete":1} x', "broken", "malformed"),
    ('{"id":3', "broken", "malformed"),
    ('[{"id":3}]', "broken", "malformed"),
    ("null", "broken", "malformed"),
    ("3", "broken", "malformed"),
    ("", "blank", "empty"),
    (" \t\r\n", "blank", "empty"),
    ("{}", "other", "not_a_post"),
    ('{"id":"3"}', "other", "not_a_post"),
    ('{"delete":{"status":{"id":1}}}', "delete", "not_a_post"),
    ('{"id":3}', "post", "bad_field"),
    ('{"id":3,"timestamp_ms":17}', "post", "bad_field"),
    ('{"id":3,"timestamp_ms":"17","user":{"followers_count":true}}', "post", "bad_field"),
    ('{"id":3,"timestamp_ms":"17","user":{"id":"3"}}', "post", "bad_field"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, *row) for i, row in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "line_id long, line string, kind string, reason string").cache()


def test_messages_are_rejected_for_the_first_reason(lines):
    found = with_reject_reason(lines.select("line_id", "line"), "line").orderBy("line_id").collect()
    assert [r.reason for r in found] == [reason for _, _, reason in PAYLOADS]


def test_text_fields_take_only_text_and_numbers(spark):
    payloads = ['{"id":1,"text":{"a":1}}', '{"id":2,"text":true,"user":{"name":[1],"lang":"en"}}', '{"id":3,"text":12}',
                r'{"id":4,"text":"{\"a\":1}","source":false}', '{"id":5,"text":"true","user":{"name":"[x]"}}', '{"id":6,"text":"[a","user":null}']
    posts = spark.createDataFrame([(p,) for p in payloads], "p string").select(decode_json(F.col("p")).alias("post"))
    found = posts.select("post.id", "post.text", "post.source", "post.user.name", "post.user.lang").orderBy("id").collect()
    assert [tuple(r) for r in found] == [(1, None, None, None, None), (2, None, None, None, "en"), (3, "12", None, None, None),
                                         (4, '{"a":1}', None, None, None), (5, "true", None, "[x]", None), (6, "[a", None, None, None)]

"""Operators over topic records that carry JSON posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, VariantType

from postwave.config import RECORD_KEY
from postwave.functions.json_posts import (JSON_OPTIONS, POST_SCHEMA, decode_json, is_blank,
                                           narrow_schema, payload_text)
from postwave.functions.evaluation import once
from postwave.functions.times import event_time_from_millis


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def decode_records(records: DataFrame, paths: list[str] | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """Record key, the ``keep`` envelope columns and the decoded post as struct ``post``.

    ``paths`` narrows the schema to the fields a job reads (dotted, e.g. 'user.lang');
    the JSON parser then skips everything else.
    """
    schema = POST_SCHEMA if paths is None else narrow_schema(paths)
    keep = keep or []
    return records.select(*RECORD_KEY, *keep,
                          once(decode_json(payload_text(F.col("value")), schema)).alias("post"))


# Flat column names of a decoded post, in schema order, with the path each comes from.
FLAT_POST_COLUMNS = [
    ("created_at", "created_at"), ("id", "id"), ("text", "text"), ("source", "source"),
    ("timestamp_ms", "timestamp_ms"), ("user_id", "user.id"), ("user_name", "user.name"),
    ("user_location", "user.location"), ("user_url", "user.url"),
    ("user_description", "user.description"), ("followers_count", "user.followers_count"),
    ("friends_count", "user.friends_count"), ("favourites_count", "user.favourites_count"),
    ("user_lang", "user.lang"), ("reply_count", "user.reply_count"),
    ("retweet_count", "user.retweet_count"), ("favorite_count", "user.favorite_count"),
    ("hashtags", "entities.hashtags"),
]


def flatten_post(post: str = "post") -> list[Column]:
    """The decoded post's leaves as top-level columns (author fields prefixed)."""
    return [F.col(f"{post}.{path}").alias(name) for name, path in FLAT_POST_COLUMNS]


def post_event_time(post: str = "post") -> Column:
    """Event time of a decoded post, from its epoch-millisecond text."""
    return event_time_from_millis(F.col(f"{post}.timestamp_ms"))


# The integer-typed fields a post must hold when present, as (path, kind).
_CHECKED_FIELDS = [("user.id", "bigint"), ("user.followers_count", "int"),
                   ("user.friends_count", "int"), ("user.favourites_count", "int")]

# A payload as the only member of a list, so that text after its object breaks the list.
_TYPED_CHECK_SCHEMA = _struct(
    ("payloads", ArrayType(_struct(
        ("id", LongType()), ("timestamp_ms", VariantType()),
        ("user", _struct(("id", LongType()), ("followers_count", IntegerType()),
                         ("friends_count", IntegerType()), ("favourites_count", IntegerType())))))),
    ("_corrupt_record", StringType()))
# The same members read as text, which tells a present-but-ill-typed value from a missing one.
_TEXT_CHECK_SCHEMA = _struct(
    ("user", _struct(("id", StringType()), ("followers_count", StringType()),
                     ("friends_count", StringType()), ("favourites_count", StringType()))))

REJECT_REASONS = ["empty", "malformed", "not_a_post", "bad_field"]


def with_reject_reason(df: DataFrame, text: str = "value") -> DataFrame:
    """``df`` with ``reason``: why its payload text is not an acceptable post, or null.

    The first that applies: 'empty' (null, empty or white space), 'malformed' (not exactly one
    JSON object), 'not_a_post' (no integer member id), 'bad_field' (author id or counts
    present but not integers of their range, or timestamp_ms not a string of digits).

    One typed parse settles most payloads: when it reports no corrupt input, the checked
    members all have the right types. Only the rest are parsed again as text to find the
    ill-typed member. The typed parse and the reason are each evaluated once per row.
    """
    listed = F.concat(F.lit('{"payloads":['), F.col(text), F.lit("]}"))
    typed = F.from_json(listed, _TYPED_CHECK_SCHEMA, {**JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"})
    staged = df.select("*", once(typed).alias("_typed"))
    dirty = F.col("_typed").getField("_corrupt_record").isNotNull()
    staged = staged.select("*", F.when(dirty, F.from_json(F.col(text), _TEXT_CHECK_SCHEMA, JSON_OPTIONS)).alias("_raw"))
    reason = _reason(F.col(text), F.col("_typed").getField("payloads"), F.col("_raw"))
    return staged.select(*df.columns, once(reason).alias("reason"))


def _reason(text: Column, payloads: Column, raw: Column) -> Column:
    post = F.get(payloads, F.lit(0))
    time = post.getField("timestamp_ms")
    digits = (F.schema_of_variant(time) == "STRING") & F.try_variant_get(time, "$", "string").rlike(r"^[0-9]+\z")
    bad_member = F.lit(False)
    for path, _ in _CHECKED_FIELDS:
        member = path.split(".")[1]
        bad_member = bad_member | (raw.getField("user").getField(member).isNotNull()
                                   & post.getField("user").getField(member).isNull())
    return (F.when(is_blank(text), "empty")
            .when(F.coalesce(F.size(payloads) != 1, F.lit(True)) | post.isNull(), "malformed")
            .when(post.getField("id").isNull(), "not_a_post")
            .when(F.coalesce(bad_member, F.lit(False)) | ~F.coalesce(digits, F.lit(False)), "bad_field"))


def clean_post_json(post: Column) -> Column:
    """A decoded post as compact JSON in schema order, null members left out."""
    return F.to_json(post)

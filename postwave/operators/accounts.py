"""Accounts known from the posts they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.config import RECORD_KEY
from postwave.operators.posts import decode_records, post_event_time
from postwave.operators.records import parse_records, valid_records

# The profile columns, each with its field in the author of a JSON post and in a delimited record.
_SOURCES = {
    "name": ("name", "userName"), "description": ("description", "userDescription"), "url": ("url", "userUrl"),
    "location": ("location", "userLocation"), "followers": ("followers_count", "userFollowersCount"),
    "friends": ("friends_count", "userFriendsCount"), "favourites": ("favourites_count", "userFavouritesCount"),
}
PROFILE = list(_SOURCES)


def account_sightings(posts: DataFrame, records: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per delivery of a post: its author's profile at that time, for :func:`account_directory`.

    ``posts`` are envelope rows of JSON posts, ``records`` of delimited records; both may be streams.
    """
    decoded = decode_records(posts, ["id", "timestamp_ms", "user"], ["timestamp"])
    json_posts = decoded.where("post.id IS NOT NULL AND post.user.id IS NOT NULL").select(
        *RECORD_KEY, "timestamp", F.lit(True).alias("is_json"), F.col("post.id").alias("post_id"),
        F.col("post.user.id").alias("user_id"), post_event_time().alias("time"),
        *(F.col(f"post.user.{json}").cast("long" if json.endswith("count") else "string").alias(name)
          for name, (json, _) in _SOURCES.items()))
    valid = valid_records(parse_records(records, zones, [*RECORD_KEY, "timestamp"])).select(
        *RECORD_KEY, "timestamp", F.lit(False).alias("is_json"), F.col("tweetId").alias("post_id"),
        F.col("userId").alias("user_id"), F.col("createdAt").alias("time"),
        *(F.col(field).alias(name) for name, (_, field) in _SOURCES.items()))
    return json_posts.unionByName(valid)


def account_directory(sightings: DataFrame) -> DataFrame:
    """One row per user_id with its newest profile, first and last sighting and post counts.

    ``sightings`` has one row per delivery of a post: user_id, the profile columns, ``time``,
    ``post_id``, ``is_json`` and the arrival columns timestamp, topic, partition and offset. The
    newest has the greatest time (null is oldest), then post id, then arrival. Deliveries are
    merged per post first, so an account with a large share of all posts is merged in parts.
    """
    order = ["time", "post_id", "timestamp", "topic", "partition", "offset"]
    per_post = sightings.groupBy("user_id", "is_json", "post_id").agg(
        F.max(F.struct(*order, *PROFILE)).alias("newest"), F.min("time").alias("first_seen"), F.max("time").alias("last_seen"))
    return per_post.groupBy("user_id").agg(
        F.max("newest").alias("newest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count_if("is_json").alias("json_posts"), F.count_if(~F.col("is_json")).alias("record_posts"),
    ).select("user_id", *(f"newest.{x}" for x in PROFILE), "first_seen", "last_seen", "json_posts", "record_posts")

"""Joining the record stream with itself: replies with the posts they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwave.functions.times import seconds_between


def reply_pairs(replies: DataFrame, originals: DataFrame) -> DataFrame:
    """Pairs (reply, original) with reply.inReplyToStatusId = original.tweetId.

    -1 marks "not a reply" and matches nothing. Both sides are typed records; repeated
    deliveries on either side give repeated pairs. An equi-join: a shuffle on the post
    id, with adaptive execution splitting a post that draws a large share of replies.
    """
    r = replies.where(F.col("inReplyToStatusId") != -1).select(
        F.col("tweetId").alias("reply_id"), F.col("userId").alias("reply_user_id"),
        F.col("inReplyToStatusId").alias("_answers"), F.col("createdAt").alias("_r_created"))
    o = originals.select(
        F.col("tweetId").alias("original_id"), F.col("userId").alias("original_user_id"),
        F.col("createdAt").alias("_o_created"))
    joined = r.join(o, F.col("_answers") == F.col("original_id"), "inner")
    return joined.select(
        "reply_id", "original_id", "reply_user_id", "original_user_id",
        seconds_between(F.col("_r_created"), F.col("_o_created")).alias("delay_seconds"))


def reply_delays(posts: DataFrame, group: str = "language") -> DataFrame:
    """Replies, exact median and greatest reply delay in seconds, per ``group`` of the answered post.

    ``posts`` holds each tweetId once. Replies are counted per delay first, so a group with a
    large share of them is ranked over its different delays only.
    """
    answered = posts.select(F.col("tweetId").alias("answered"), F.col("createdAt").alias("asked_at"), group)
    replies = posts.where(F.col("inReplyToStatusId") != -1).select(
        F.col("inReplyToStatusId").alias("answered"), F.col("createdAt").alias("replied_at"))
    delays = (replies.join(answered, "answered")
              .groupBy(group, seconds_between(F.col("replied_at"), F.col("asked_at")).alias("delay"))
              .agg(F.count("*").alias("n")))
    per_group = Window.partitionBy(group)
    ranked = delays.select(group, "delay", "n", F.sum("n").over(per_group).alias("total"),
                           F.sum("n").over(per_group.orderBy("delay")).alias("upto"))

    def at(rank):
        return F.max(F.when((F.col("upto") - F.col("n") < rank) & (rank <= F.col("upto")), F.col("delay")))

    return ranked.groupBy(group).agg(
        F.sum("n").alias("replies"),
        ((at(F.floor((F.col("total") + 1) / 2)) + at(F.floor((F.col("total") + 2) / 2))) / 2).alias("median_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"))

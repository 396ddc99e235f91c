"""Conversations among posts: who answers whom, and where a thread began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def threads(posts: DataFrame) -> DataFrame:
    """(tweetId, root_id, depth, thread_posts) of every post of (tweetId, inReplyToStatusId).

    ``posts`` holds each tweetId once. A post that answers none of them starts a thread of
    depth 0. Every post points at the one it answers; in each step it takes over the pointer
    of the post it points at, so the way covered doubles and a chain of a thousand answers
    ends after ten joins. Posts that have reached a start leave the join. No chain is longer
    than there are posts: what is open after that many steps runs in a circle, and has no
    root, depth or size.

    Each step is written to the checkpoint folder, which keeps plans short and survives lost
    executors.
    """
    known = posts.select(F.col("tweetId").alias("answered"))
    answers = (F.col("inReplyToStatusId") == F.col("answered")) & (F.col("inReplyToStatusId") != -1)
    linked = posts.join(known, answers, "left").select("tweetId", "answered").checkpoint()
    starts = linked.where("answered IS NULL").select(
        "tweetId", F.col("tweetId").alias("root_id"), F.lit(0).cast("long").alias("depth"))
    open_posts = linked.where("answered IS NOT NULL").select(
        "tweetId", F.col("answered").alias("at"), F.lit(1).cast("long").alias("steps"))
    settled, covered, longest = starts, 1, open_posts.count()
    while covered <= 2 * longest and not open_posts.isEmpty():
        # Where a post points at is settled, or points further itself.
        ahead = (settled.select(F.col("tweetId").alias("at"), F.col("root_id").alias("next"),
                                F.col("depth").alias("more"), F.lit(True).alias("ends"))
                 .unionByName(open_posts.select(F.col("tweetId").alias("at"), F.col("at").alias("next"),
                                                F.col("steps").alias("more"), F.lit(False).alias("ends"))))
        moved = open_posts.join(ahead, "at").select(
            "tweetId", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), "ends").checkpoint()
        settled = settled.unionByName(moved.where("ends").select(
            "tweetId", F.col("at").alias("root_id"), F.col("steps").alias("depth")))
        open_posts = moved.where("NOT ends").drop("ends")
        covered *= 2
    sizes = settled.groupBy("root_id").agg(F.count("*").alias("thread_posts"))
    circles = open_posts.select("tweetId", *(F.lit(None).cast("long").alias(x) for x in ("root_id", "depth", "thread_posts")))
    return (settled.join(sizes, "root_id").select("tweetId", "root_id", "depth", "thread_posts")
            .unionByName(circles))

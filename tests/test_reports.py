"""Reports over posts, compared with plain Python over small made-up rows."""

import random
import statistics
from datetime import datetime, timedelta, timezone

from postwave.operators.accounts import account_directory
from postwave.operators.joins import reply_delays
from postwave.operators.threads import threads

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_threads_follow_chains_and_find_circles(spark):
    rng = random.Random(5)
    answers = {x: rng.choice([-1, 9999, *range(x)]) if x else -1 for x in range(60)}
    answers |= {x: x - 1 for x in range(101, 140)} | {100: -1}
    answers |= {200: 201, 201: 202, 202: 200, 203: 202, 204: 204}

    def root(post):
        seen = []
        while answers[post] in answers and answers[post] != -1:
            seen.append(post)
            post = answers[post]
            if post in seen:
                return None, None
        return post, len(seen)

    roots = {x: root(x) for x in answers}
    sizes = [x for x, _ in roots.values()]
    found = threads(spark.createDataFrame(list(answers.items()), "tweetId long, inReplyToStatusId long"))
    assert sorted(map(tuple, found.collect())) == sorted(
        ((x, *y, sizes.count(y[0]) if y[0] is not None else None) for x, y in roots.items()), key=lambda row: row[0])


def test_threads_of_no_posts(spark):
    assert threads(spark.createDataFrame([], "tweetId long, inReplyToStatusId long")).collect() == []


def test_reply_delays_have_exact_medians(spark):
    rng = random.Random(7)
    posts = [(x, rng.choice([-1, 500, *range(40)]), START + timedelta(seconds=rng.randrange(300)),
              rng.choice(["en", "es", None])) for x in range(120)]
    by_id, delays = {x[0]: x for x in posts}, {}
    for _, answered, time, _ in posts:
        if answered in by_id:
            asked = by_id[answered]
            delays.setdefault(asked[3], []).append(int((time - asked[2]).total_seconds()))
    found = reply_delays(spark.createDataFrame(posts, "tweetId long, inReplyToStatusId long, createdAt timestamp, language string"))
    assert {x[0]: tuple(x[1:]) for x in found.collect()} == {
        x: (len(y), statistics.median(y), max(y)) for x, y in delays.items()}


def test_account_directory_keeps_the_newest_profile(spark):
    def row(user, post, time, name, is_json, offset):
        return (user, post, time and START + timedelta(hours=time), name, None, None, None, 1, 2, 3, is_json, START, "t", 0, offset)

    rows = [row(1, 10, 1, "old", True, 0), row(1, 11, 5, None, False, 1), row(1, 11, 5, None, False, 1),
            row(1, 12, None, "undated", True, 2), row(2, 13, None, "first", True, 3), row(2, 13, None, "second", True, 4)]
    found = account_directory(spark.createDataFrame(
        rows, "user_id long, post_id long, time timestamp, name string, description string, url string, location string, "
              "followers long, friends long, favourites long, is_json boolean, timestamp timestamp, topic string, partition int, offset long"))
    assert [(x.user_id, x.name, x.json_posts, x.record_posts, x.last_seen is None) for x in found.orderBy("user_id").collect()] == [
        (1, None, 2, 1, False), (2, "second", 1, 0, True)]

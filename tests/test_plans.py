"""Physical-plan properties the jobs rely on to scale, read from ``explain`` output."""

import contextlib
import io
import os
import re

from postwave.plans import record_jobs, topic_jobs
from tests.conftest import data_root


def physical_plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def tables():
    return os.path.join(data_root(), "sf0.01")


def test_each_payload_is_parsed_once_even_under_filters(spark):
    for job in (topic_jobs.language_windows, topic_jobs.english_users, topic_jobs.big_data_text,
                topic_jobs.followers_over_100, topic_jobs.quarantine_undecodable):
        plan = physical_plan(job(spark, tables()))
        # A second parse stands only in a branch for doubtful payloads: texts that look like other JSON values,
        # read again with their own types, and in the reject check members of the wrong type.
        schemas = [parse.split("), (allow")[0] for parse in plan.split("from_json(")[1:]]
        assert len(schemas) == (1 if job is topic_jobs.followers_over_100 else 2), job.__name__
        if job is not topic_jobs.quarantine_undecodable:
            assert sum("VariantType" not in schema for schema in schemas) == 1, job.__name__


def test_copies_are_combined_before_the_dedup_shuffle(spark):
    plan = physical_plan(topic_jobs.count_by_language(spark, tables()))
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange hashpartitioning(topic")]
    assert exchanges, plan
    below = lines[exchanges[-1] + 1]
    assert below.startswith("HashAggregate"), plan


def test_keyword_and_zone_lookups_are_broadcast(spark):
    assert "BroadcastHashJoin" in physical_plan(topic_jobs.track_hashtags(spark, tables()))
    plan = physical_plan(record_jobs.decode_delimited(spark, tables()))
    assert len(re.findall(r"BroadcastHashJoin", plan)) == 2


def test_preview_cuts_each_batch_inside_tasks_before_the_shuffle(spark):
    plan = physical_plan(topic_jobs.batch_preview(spark, tables()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns_and_push_the_topic_filter(spark):
    plan = physical_plan(topic_jobs.count_by_language(spark, tables()))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,tweets)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan

"""Jobs over the delimited record topic (``record_messages``) and the zone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwave.config import ARRIVAL_ORDER, RECORD_KEY
from postwave.functions.delimited import FIELD_NAMES
from postwave.operators.dedup import distinct_records, last_per_key
from postwave.operators.joins import reply_delays, reply_pairs
from postwave.operators.records import (parse_records, record_dates, rejected_records,
                                        valid_records)
from postwave.operators.threads import threads
from postwave.operators.windows import sliding_count
from postwave.session import checkpoint_root
from postwave.sources.tables import RECORD_MESSAGES, ZONE_OFFSETS, read_table, read_topic_table
from postwave.sources.zones import zone_lookup


def _records(spark, tables_dir) -> DataFrame:
    """The delimited record table as raw envelope rows (copies not yet removed)."""
    return read_topic_table(spark, tables_dir, RECORD_MESSAGES)


def _zones(spark, tables_dir) -> DataFrame:
    return zone_lookup(read_table(spark, tables_dir, ZONE_OFFSETS))


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with typed fields and its reject reason (null when valid), copies included.

    Records are parsed where they are scanned; jobs remove copies from the columns they keep.
    """
    return parse_records(_records(spark, tables_dir), _zones(spark, tables_dir),
                         [*RECORD_KEY, "timestamp"])


def _valid_fields(spark, tables_dir, names) -> DataFrame:
    """One row per valid record: its key and the given fields."""
    return distinct_records(valid_records(parsed_records(spark, tables_dir)).select(*RECORD_KEY, *names))


def decode_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with their nineteen typed fields under the document names."""
    return _valid_fields(spark, tables_dir, FIELD_NAMES)


def delimited_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded, with the first reason and the raw text."""
    return distinct_records(rejected_records(parsed_records(spark, tables_dir), RECORD_KEY))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post and account dates of 19-field records as instants and display text."""
    return distinct_records(record_dates(_records(spark, tables_dir), _zones(spark, tables_dir), RECORD_KEY))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per post id: the valid record delivered last (greatest arrival).

    Copies of a record cannot change which one is last and need no separate pass.
    """
    valid = valid_records(parsed_records(spark, tables_dir))
    return last_per_key(valid, ["tweetId"], ARRIVAL_ORDER,
                        [f for f in FIELD_NAMES if f != "tweetId"]).select(*FIELD_NAMES)


def record_language_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per post language in sliding windows over their creation time."""
    return sliding_count(_valid_fields(spark, tables_dir, ["createdAt", "language"]), "createdAt", ["language"])


def reply_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply paired with the record of the post it answers."""
    valid = _valid_fields(spark, tables_dir, ["tweetId", "userId", "inReplyToStatusId", "createdAt"])
    return reply_pairs(valid, valid)


def _latest_posts(spark, tables_dir, names) -> DataFrame:
    """The given fields of each post id's valid record delivered last."""
    return last_per_key(valid_records(parsed_records(spark, tables_dir)), ["tweetId"],
                        [*ARRIVAL_ORDER, "topic"], names).select("tweetId", *names)


def reply_delay_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast posts are answered: median and greatest delay per language of the answered post."""
    return reply_delays(_latest_posts(spark, tables_dir, ["inReplyToStatusId", "createdAt", "language"]))


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with the post that started its conversation, its depth and the thread's size."""
    checkpoint_root(spark)
    return threads(_latest_posts(spark, tables_dir, ["inReplyToStatusId"]))


def write_decoded_records(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write valid records as documents (author fields nested under ``user``) to
    ``out_dir/documents`` and rejects with reason and raw text to ``out_dir/rejects``,
    parsing every record once."""
    from postwave.operators.records import as_documents

    parsed = distinct_records(parsed_records(spark, tables_dir)).persist()
    try:
        as_documents(valid_records(parsed)).write.mode("overwrite").parquet(f"{out_dir}/documents")
        rejected_records(parsed, RECORD_KEY).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    finally:
        parsed.unpersist()

"""Reference SQL for the jobs, as DuckDB queries over the input tables.

Each ``<job>.sql`` file beside this module states, in plain SQL over views named after
the tables (``post_messages``, ``record_messages``, ``feed_lines``, ``keyword_lists``,
``zone_offsets``), what the job of that name returns. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    """The reference SQL of one job, by job name."""
    return (SQL_FOLDER / f"{name}.sql").read_text()


# Jobs whose final result is stated by another job's SQL: the streaming runs of the
# language windows end with the batch table, and printing every message shows the
# payload texts.
SHARED_SQL = {
    "print_every_message": "payload_text",
    "language_windows_stream": "language_windows",
    "language_windows_resume": "language_windows",
    "language_windows_to_index": "language_windows",
    "tracked_feed_language_windows_batch": "tracked_feed_language_windows",
    "ai_mentions": "ai_mentions_stream",
    "topic_source_batch": "topic_source",
    "topic_source_parallel_batch": "topic_source_parallel",
    "big_data_raw_mentions_batch": "big_data_raw_mentions",
    "reply_join_batch": "reply_join",
}


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    own = {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
    shared = {job: own[source] for job, source in SHARED_SQL.items()}
    return {**own, **shared}

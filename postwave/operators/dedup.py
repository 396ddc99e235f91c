"""Removing repeated deliveries.

A topic table can hold the same record twice (an at-least-once transport wrote it
again); such copies are identical rows under the same (topic, partition, offset). A
producer retry is different: the same payload at a new offset, which counts as a new
record. Post-level deduplication (one row per post id) removes those as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record.

    ``df`` must carry the record key (topic, partition, offset) and only columns that
    are functions of the record, so copies stay identical and a hash ``distinct`` keeps
    one of each. The distinct combines copies inside each task before the shuffle, so
    even a record copied a million times sends at most one row per task. Project the
    columns a job needs before calling it: the shuffle then carries decoded fields
    rather than raw payloads.
    """
    return df.distinct()


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  carry: list[str]) -> DataFrame:
    """For each key, the row with the smallest ``order`` tuple, keeping ``carry`` columns.

    A grouped ``min`` over a struct rather than a ranking window: every task keeps only
    its best row per key before the shuffle, so a key repeated a million times moves
    one row per task instead of a million.
    """
    return _extreme_per_key(df, keys, order, carry, F.min)


def last_per_key(df: DataFrame, keys: list[str], order: list[str],
                 carry: list[str]) -> DataFrame:
    """For each key, the row with the greatest ``order`` tuple; see :func:`first_per_key`."""
    return _extreme_per_key(df, keys, order, carry, F.max)


def _extreme_per_key(df, keys, order, carry, pick):
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    best = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order) if c not in keys]
    out += [F.col(f"_best._c{i}").alias(c) for i, c in enumerate(carry)
            if c not in keys and c not in order]
    return best.select(*out)

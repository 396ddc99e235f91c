"""Projections, filters, counts and set operations over post tables and streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.config import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_field(df: DataFrame, expression: str) -> DataFrame:
    """Project one nested path or SQL expression; a path is named after its leaf."""
    return df.selectExpr(expression)


def filter_contains(df: DataFrame, column: Column | str, needle: str) -> DataFrame:
    """Rows whose column holds ``needle`` as a case-sensitive substring; nulls never match."""
    return df.where(_col(column).contains(needle))


def filter_greater_than(df: DataFrame, column: Column | str, threshold: int) -> DataFrame:
    """Rows whose column is strictly above ``threshold``; nulls never match."""
    return df.where(_col(column) > F.lit(threshold))


def count_by(df: DataFrame, column: Column | str, alias: str | None = None,
             count_name: str = "n") -> DataFrame:
    """Row count per value of a column, null being its own group.

    Counting is a two-phase hash aggregation: each task combines its rows first, so a
    value held by a third of all rows still sends only one partial count per task.
    """
    key = _col(column)
    if alias:
        key = key.alias(alias)
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def min_max(df: DataFrame, column: Column | str, min_name: str = "min",
            max_name: str = "max") -> DataFrame:
    """Least and greatest non-null value in one row; both null on an empty input."""
    c = _col(column)
    return df.agg(F.min(c).alias(min_name), F.max(c).alias(max_name))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Merge frames with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after checking that it is small.

    One bounded job counts at most ``max_rows + 1`` rows and their size as JSON text. A
    larger table is returned unmarked, so the join falls back to a shuffle join (which
    adaptive execution may still turn into a broadcast from runtime sizes).
    """
    sample = df.limit(max_rows + 1)
    stats = sample.agg(F.count(F.lit(1)).alias("rows"),
                       F.sum(F.length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))))
                       .alias("bytes")).first()
    if stats["rows"] <= max_rows and (stats["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df

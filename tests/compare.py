"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, TimestampNTZType, TimestampType

TABLE_NAMES = ["post_messages", "record_messages", "feed_lines", "keyword_lists", "zone_offsets"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(field.name))
    rows = df.select(*cols).collect()
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    names = [d[0] for d in described]
    exprs = []
    for name, dtype, *_ in described:
        q = f'"{name}"'
        exprs.append(f"epoch_us({q}) AS {q}" if dtype.startswith("TIMESTAMP") else q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql}) AS reference").fetchall()
    return names, Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    only_spark = s_rows - d_rows
    only_sql = d_rows - s_rows
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")

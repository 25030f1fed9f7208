"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import collections
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

TABLES = ("feed_lines", "topic_records", "edits", "snapshot_writes", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    table = con.execute(sql).to_arrow_table()
    columns = []
    for field, column in zip(table.schema, table.columns):
        if pa.types.is_timestamp(field.type):
            column = column.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(field.type):
            column = column.cast(pa.date32()).cast(pa.int32())
        columns.append(column.to_pylist())
    return table.column_names, list(zip(*columns)) if columns else []


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, DateType):
            c = F.unix_date(c)
        cols.append(c.alias(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = collections.Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = collections.Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duckdb = list((right - left).elements())[:5]
    assert left == right, f"spark only: {only_spark}\nduckdb only: {only_duckdb}"

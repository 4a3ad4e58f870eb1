"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["user_visit_action", "user_info", "city_info", "product_info", "ads_log", "ads_blacklist"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(field.name, "yyyy-MM-dd HH:mm:ss.SSS").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(_norm(v) for v in row) for row in df.select(cols).collect()]


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    finally:
        con.close()


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    names, expected = duck_rows(sql, folder)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        got_set, exp_set = set(got), set(expected)
        only_got = [r for r in got_sorted if r not in exp_set][:5]
        only_exp = [r for r in exp_sorted if r not in got_set][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in Spark: {only_got}; "
            f"only in SQL: {only_exp}"
        )


def assert_same_rows_in_duckdb(df: DataFrame, sql: str, folder: str, scratch: str) -> None:
    """Compare a large result inside DuckDB: both sides as multisets, timestamps as epoch micros."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(field.name).cast("timestamp")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    out = os.path.join(scratch, "spark_result")
    df.select(cols).write.parquet(out)
    con = duck_connection(folder)
    try:
        con.execute(f"CREATE TEMP TABLE raw_want AS {sql}")
        names = [r[0] for r in con.execute("DESCRIBE raw_want").fetchall()]
        types = {r[0]: r[1] for r in con.execute("DESCRIBE raw_want").fetchall()}
        assert names == df.columns, f"columns differ: {df.columns} vs {names}"
        select = ", ".join(
            f"epoch_us({n}) AS {n}" if types[n].startswith("TIMESTAMP") else n for n in names
        )
        con.execute(f"CREATE TEMP TABLE want AS SELECT {select} FROM raw_want")
        con.execute(f"CREATE TEMP TABLE got AS SELECT {', '.join(names)} FROM read_parquet('{out}/*.parquet')")
        missing = con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchall()[0][0]
        extra = con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchall()[0][0]
        total = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
        assert (missing, extra) == (0, 0), f"{missing} rows missing and {extra} extra of {total}"
    finally:
        con.close()

"""Multiset comparison of Spark rows with DuckDB rows."""

import math
from collections import Counter
from decimal import Decimal

import duckdb

LINE_TABLES = ["movie_lines", "rating_lines", "trip_lines", "video_lines"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in LINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(spark_df, data_dir: str, sql: str):
    columns, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"

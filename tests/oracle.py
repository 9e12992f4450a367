"""Compare a Spark DataFrame with the rows of a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ["posts", "feed_messages", "archive_files", "sentence_scores", "lang_samples",
          "profile_files", "lexicon"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def norm(v, digits=9):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", json.dumps(x, default=str)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, digits=9):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = sorted(rows_of(df, digits), key=sort_key)
    exp = sorted([tuple(norm(x, digits) for x in r) for r in expected], key=sort_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)

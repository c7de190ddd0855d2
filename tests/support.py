"""Test support: a local Spark session, the test tables, a DuckDB runner, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import sys
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = ["timeline_pages", "followed_lists", "page_lines", "log_records", "stored_posts", "publish_receipts"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def make_session():
    """A local session for tests, with its own checkpoint folder."""
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="tideline-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tideline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    return session


def duckdb_frame(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A hashable, comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", round(float(v), 6)) if abs(v) < 2**53 else v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def assert_same_rows(spark_df, sql: str, root: str):
    cols, duck = duckdb_frame(sql, root)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    left = sorted(rows_of_spark(spark_df), key=repr)
    right = sorted(rows_of_duck(duck), key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)

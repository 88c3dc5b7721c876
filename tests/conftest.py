"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import glob
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = Path(__file__).resolve().parent.parent
SQL_DIRS = [REPO / "tillroll" / d / "sql" for d in ("plans", "operators", "streaming", "sources")]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    if not session.conf.get("tillroll.output.dir", None):
        session.conf.set("tillroll.output.dir", tempfile.mkdtemp(prefix="tillroll-test-out-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def reference_sql(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def duck(folder) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(str(folder), "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return format(value, "f")
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, (bool, int)):
        return value
    return str(value)


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in df.collect())


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    """The DataFrame equals the SQL result: same columns and the same multiset of rows."""
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    want = [tuple(normalize(v) for v in r) for r in cur.fetchall()]
    got_rows = df.collect()
    got = [tuple(normalize(v) for v in r) for r in got_rows]
    assert df.columns == columns
    if ordered:
        assert got == want
    else:
        g, w = collections.Counter(got), collections.Counter(want)
        assert g == w, (f"{len(got)} vs {len(want)} rows; only in Spark: "
                        f"{list((g - w).elements())[:3]}; only in SQL: {list((w - g).elements())[:3]}")

import math
import os
import sys
import tempfile
from collections import Counter

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers started by Spark must import the package too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_dir(scale: str) -> str:
    """The folder of one scale (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="pulsegrid-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pulsegrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pulsegrid-case-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got, expected, rel=1e-9):
    """Compare two lists of row tuples as multisets; floats to a relative tolerance."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if Counter(got) == Counter(expected):
        return
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in r)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=rel, abs=1e-9), (g, e)
            else:
                assert a == b, (g, e)


def duckdb_rows(sql: str, base: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return [tuple(_norm(_naive(x)) for x in r) for r in out]


def _naive(x):
    import datetime as dt

    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return x

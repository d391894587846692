import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("raw_observations", "api_pages", "fetch_requests", "price_history", "actor", "film",
          "film_language", "rental_customer")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lake-tests-")
    s = (SparkSession.builder.master("local[4]").appName("indicator-lake-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.checkpoint.dir", scratch + "/checkpoints")
         .config("spark.sql.warehouse.dir", scratch + "/warehouse")
         .config("spark.local.dir", scratch + "/local")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = f"{sf_dir}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{float(v):.6e}")
                 for v in row)


def values_equal(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    numeric = (int, float)
    if (isinstance(a, float) or isinstance(b, float) or rel > 1e-6) and isinstance(a, numeric) \
            and isinstance(b, numeric) and not isinstance(a, bool):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key=None, rel=1e-9, skip=()):
    """Order-insensitive comparison of a Spark result with expected rows.

    Rows are matched by ``key`` columns when given (then compared column by
    column), else sorted on all columns.
    """
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = [c for c in got.columns if c not in skip]
    if key:
        idx = [cols.index(k) for k in key]
        gmap = {}
        for r in got[cols].itertuples(index=False, name=None):
            gmap[tuple(_norm(r[i]) for i in idx)] = tuple(_norm(v) for v in r)
        assert len(gmap) == len(got), "duplicate keys in result"
        for r in expected[cols].itertuples(index=False, name=None):
            r = tuple(_norm(v) for v in r)
            k = tuple(r[i] for i in idx)
            assert k in gmap, f"missing key {k}"
            g = gmap[k]
            for c, a, b in zip(cols, g, r):
                assert values_equal(a, b, rel), f"{k} {c}: got {a!r} expected {b!r}"
    else:
        g = sorted(rows_of(got, cols), key=_key)
        e = sorted(rows_of(expected, cols), key=_key)
        for a, b in zip(g, e):
            assert all(values_equal(x, y, rel) for x, y in zip(a, b)), f"got {a} expected {b}"

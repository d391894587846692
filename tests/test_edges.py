"""Edge cases of the lake's rules, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from indicator_lake.operators import cleaning, envelopes


def test_single_period_profile_drops_period_but_clean_keeps_it(spark):
    raw = spark.createDataFrame([("D", "2000", "1", "A"), ("D", "2000", "2", "B")],
                                "DATABASE_ID string, TIME_PERIOD string, OBS_VALUE string, REF_AREA string")
    kept, decisions = cleaning.drop_constant_columns(raw)
    assert "TIME_PERIOD" not in kept.columns
    from indicator_lake.plans.clean import clean
    assert clean(raw).columns == ["DATABASE_ID", "TIME_PERIOD", "OBS_VALUE", "REF_AREA"]


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert cleaning.union_datasets(a, a, a).count() == 3


def test_validate_raise_mode(spark):
    pages = spark.createDataFrame([(1, '{"value":[{"a":1}]}'), (2, "{}")], "fetch_id bigint, body string")
    assert envelopes.validate(pages.where("fetch_id = 1"), on_error="raise").count() == 1
    with pytest.raises(Exception):
        envelopes.validate(pages, on_error="raise").collect()


class _Context:
    """A stand-in SparkContext without a checkpoint folder."""

    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, d):
        self.folder = d + "/run"


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.sparkContext = _Context(master)
        self.conf = _Conf()


def test_checkpoint_folder_when_unset():
    from indicator_lake import runtime

    local = _Session("local[2]")
    assert runtime.checkpoint_root(local) == runtime.checkpoint_root(local)
    with pytest.raises(ValueError):
        runtime.checkpoint_root(_Session("yarn"))


def test_checkpoint_folder_from_session(spark):
    from indicator_lake import runtime

    assert runtime.checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_python_operators_work_from_another_folder(tmp_path):
    """Executor workers import the package even when only the driver has it on its path."""
    import os
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "cp")!r}).getOrCreate())
        from indicator_lake.operators import envelopes
        # A made-up answer body.
        pages = spark.createDataFrame([(1, "u", '{{"value":[{{"REF_AREA":"X"}}]}}')], "fetch_id bigint, url string, body string")
        print("rows", envelopes.flatten(pages).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=str(tmp_path), env=env, capture_output=True, text=True,
                         timeout=300)
    assert "rows 1" in out.stdout, out.stderr[-2000:]


def test_side_table_broadcast_only_within_the_byte_bound(spark):
    from indicator_lake import runtime

    big = spark.range(1000).select((F.col("id") % 10).cast("string").alias("k"), F.col("id"))
    small = big.groupBy("k").count()
    assert runtime.row_width(small.schema) == 28

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(runtime.join_aggregate(big, small, "k"))
    # Over the bound no hint is given; Spark then decides from its own measured size.
    joined = runtime.join_aggregate(big, small, "k", max_broadcast_bytes=100)
    assert joined.count() == 1000 and joined.where("count = 100").count() == 1000

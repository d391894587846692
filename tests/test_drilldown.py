import os
import shutil

import pytest

from indicator_lake.streaming import drilldown
from indicator_lake.streaming.common import finished_batches
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_statistics_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = drilldown.stats_drilldown_job(spark, folder)
    assert_same_rows(got, duck(folder, drilldown.STATS_DRILLDOWN_SQL), key=["INDICATOR", "level", "REF_AREA", "decade"])


def test_further_loads_read_only_their_own_rows(spark, sf0001, tmp_path):
    landed = tmp_path / "raw_observations.parquet"
    parts = tmp_path / "parts"
    spark.read.parquet(f"{sf0001}/raw_observations.parquet").repartition(5).write.parquet(str(parts))
    files = sorted(parts.glob("part-*"))
    assert len(files) == 5
    landed.mkdir()
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    def load(some):
        for f in some:
            shutil.copy(f, landed / f.name)
            os.utime(landed / f.name, (1_700_000_000 + files.index(f),) * 2)  # batches take files in the order of their times
        drilldown.run_drilldown(spark, str(tmp_path), store, checkpoint, files_per_batch=1, merge_every=2).awaitTermination()

    load(files[:3])
    for f in files[:3]:  # a later load that read them again would fail or miss rows
        (landed / f.name).unlink()
    load(files[3:])
    assert finished_batches(spark, f"{store}/single") == [0, 1, 2, 3, 4]
    assert finished_batches(spark, f"{store}/merged") == [1, 3]
    expected = duck(sf0001, drilldown.STATS_DRILLDOWN_SQL)
    key = ["INDICATOR", "level", "REF_AREA", "decade"]
    assert_same_rows(drilldown.drilldown(spark, store), expected, key=key)

    # The batches that merge and the last one run once more, as after a failure.
    for n in (3, 4):
        drilldown.store_batch(store, merge_every=2)(spark.read.parquet(str(files[0])), n)
        drilldown.store_batch(store, merge_every=2)(spark.read.parquet(str(files[n])), n)
    total = drilldown.drilldown(spark, store).where("level = 'all'").agg({"count_obs": "sum"}).first()[0]
    assert total == spark.read.parquet(str(parts)).count()


def test_rows_without_values_periods_or_keys(spark, tmp_path):
    rows = [("I", "A", "n/a", "1999"), ("I", "A", "..", "1991"), ("I", None, "4", "x"), ("I", None, "1", None), ("I", None, "3", "-2147483648"),
            ("I", None, "2", "x"), ("J", "A", "5", "-1")]
    raw = spark.createDataFrame([("D", *r) for r in rows], "DATABASE_ID string, INDICATOR string, REF_AREA string, OBS_VALUE string, TIME_PERIOD string")
    drilldown.store_batch(str(tmp_path))(raw, 0)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in drilldown.drilldown(spark, str(tmp_path)).collect()}
    assert got["I", "area_decade", "A", 1990] == (2, None, None, None, None)
    assert got["I", "area_decade", None, None] == got["I", "area", None, None] == got["I", "decade", None, None] == (4, 2.5, 2.0, 1.0, 4.0)
    assert got["I", "all", None, None] == (6, 2.5, 2.0, 1.0, 4.0)
    assert got["J", "decade", None, -10] == (1, 5.0, 5.0, 5.0, 5.0)
    assert drilldown.drilldown(spark, str(tmp_path / "none")).count() == 0

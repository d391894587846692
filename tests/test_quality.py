import pytest

from indicator_lake.plans import quality
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["indicator_catalog", "area_quality_report", "zero_fill_impact"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_quality_reports_match_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same_rows(getattr(quality, name)(spark, d), duck(d, getattr(quality, name.upper() + "_SQL")))


def test_series_key_counts_null_breakdowns(spark):
    # Made-up rows: two series differ only by where the null sits.
    rows = [("D", "I", "A", None, "x", "_T", "_Z", "U", "2000", "1", None, "False"),
            ("D", "I", "A", "x", None, "_T", "_Z", "U", "2000", "1", None, "False")]
    cols = "DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, UNIT_MEASURE, TIME_PERIOD, OBS_VALUE, OBS_STATUS, LATEST_DATA"
    df = spark.createDataFrame(rows, ", ".join(f"{c.strip()} string" for c in cols.split(",")))
    key = quality._series_key()
    assert df.select(key.alias("k")).distinct().count() == 2


def test_zero_filling_moves_means_and_ranks(spark, tmp_path):
    # In D, areas A and B have equal means but for rounding; C reports a zero, junk and a missing value.
    rows = [("D", "A", "0.1"), ("D", "A", "0.2"), ("D", "A", "0.3"), ("D", "B", "0.3"), ("D", "B", "0.2"), ("D", "B", "0.1"), ("D", "C", "0"),
            ("D", "C", "n/a"), ("D", "C", None), ("D", "C", "0.5"), ("D", None, " "), ("D", "J", "junk")]
    spark.createDataFrame(rows, "DATABASE_ID string, REF_AREA string, OBS_VALUE string").write.parquet(str(tmp_path / "raw_observations.parquet"))
    got = {r.REF_AREA: tuple(r)[2:] for r in quality.zero_fill_impact(spark, str(tmp_path)).collect()}
    assert [got[a][-2:] for a in "ABC"] == [(1, 2), (1, 2), (3, 1)]
    assert got["C"][:2] == (4, 1) and abs(got["C"][2] - 0.5 / 3) < 1e-12 and got["C"][3] == 0.25
    assert got[None] == (1, 1, 0.0, None, 4, None) and got["J"] == (1, 0, None, None, None, None)

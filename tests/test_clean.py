import pytest

from indicator_lake.plans import clean
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_clean_job_matches_sql(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    got = clean.clean_job(spark, d, lake_root=str(tmp_path / "lake"))
    assert_same_rows(got, duck(d, clean.TRUSTED_SQL))


def test_clean_job_rerun_gives_same_rows(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    a = clean.clean_job(spark, sf0001, lake_root=root).collect()
    b = clean.clean_job(spark, sf0001, lake_root=root).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_value_parsing_rules(spark):
    from indicator_lake.functions.values import parse_period, parse_value, value_outcome
    rows = [("1.5",), (" 12.5  ",), ("1.234E+05",), ("-3",), ("",), ("   ",), (None,), ("n/a",), ("..",),
            ("-",), ("NaN",), ("1,234.5",), ("not available",), (".5",), ("+2e-3",)]
    df = spark.createDataFrame(rows, "v string")
    got = [(r.o, r.p) for r in df.select(value_outcome("v").alias("o"), parse_value("v").alias("p")).collect()]
    assert got == [("number", 1.5), ("number", 12.5), ("number", 123400.0), ("number", -3.0),
                   ("missing", 0.0), ("missing", 0.0), ("missing", 0.0), ("junk", None), ("junk", None),
                   ("junk", None), ("junk", None), ("junk", None), ("junk", None), ("number", 0.5),
                   ("number", 0.002)]
    per = spark.createDataFrame([("2001",), (" 1999 ",), (None,), ("20x1",), ("2001.0",)], "t string")
    assert [r.p for r in per.select(parse_period("t").alias("p")).collect()] == [2001, 1999, None, None, None]


@pytest.mark.parametrize("name", ["distinct_profile", "drop_constant_columns", "obs_value_parse_report",
                                  "duplicate_observation_report", "conflicting_observation_report",
                                  "dedup_observations", "raw_csv_roundtrip"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reports_match_sql(spark, request, which, name, tmp_path):
    d = request.getfixturevalue(which)
    fn = getattr(clean, name)
    sql = getattr(clean, name.upper() + "_SQL")
    kwargs = {"lake_root": str(tmp_path / "lake")} if name == "raw_csv_roundtrip" else {}
    assert_same_rows(fn(spark, d, **kwargs), duck(d, sql))


def test_quarantine_written_beside_trusted(spark, odd, tmp_path):
    root = str(tmp_path / "lake")
    got = clean.observation_quarantine(spark, odd, lake_root=root)
    assert_same_rows(got, duck(odd, clean.OBSERVATION_QUARANTINE_SQL))
    assert (tmp_path / "lake" / "trusted" / "quarantine").is_dir()


def test_clean_drops_constant_extra_columns(spark):
    # Made-up rows: FREQ is constant, FLAG is one value plus nulls, NOTE is all null.
    rows = [("D1", "2000", "1", "AAA", "A", None, "E", "x"), ("D1", "2001", None, "BBB", "A", None, None, "y")]
    raw = spark.createDataFrame(rows, "DATABASE_ID string, TIME_PERIOD string, OBS_VALUE string, REF_AREA string, "
                                      "FREQ string, NOTE string, FLAG string, OBS_ID string")
    out = clean.clean(raw, extra_columns=("FREQ", "NOTE", "FLAG", "OBS_ID"))
    assert out.columns == ["DATABASE_ID", "TIME_PERIOD", "OBS_VALUE", "REF_AREA", "OBS_ID"]
    assert sorted(r.OBS_VALUE for r in out.collect()) == [0.0, 1.0]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_trusted_zone_keeps_every_dataset_value(spark, tmp_path, fmt):
    from indicator_lake.lake import Lake
    # Made-up rows, one with an empty dataset code.
    raw = spark.createDataFrame([("", "2000", "1", "A"), ("D/1", "2001", " 2 ", "B"), ("D/1", None, "x", None)],
                                "DATABASE_ID string, TIME_PERIOD string, OBS_VALUE string, REF_AREA string")
    lake = Lake(str(tmp_path / "lake"), trusted_format=fmt)
    got = sorted(clean.run_clean(spark, raw, lake).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([("", 2000, 1.0, "A"), ("D/1", 2001, 2.0, "B"),
                                                        ("D/1", None, None, None)], key=str)


def test_whole_rows_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    from indicator_lake.operators import cleaning
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    once = spark.range(1000).selectExpr("cast(id as string) as a", "if(id % 2 = 0, null, 'x') as b")
    rows = cleaning.distinct_rows(once.union(once.where("a < 10")))
    sizes = rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 1000 and max(sizes) < 250

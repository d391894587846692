import pytest

from indicator_lake.operators import headlines as ops
from indicator_lake.plans import headlines
from tests.conftest import assert_same_rows, duck

HEADLINES = "INDICATOR string, REF_AREA string, TIME_PERIOD int, value double"


@pytest.mark.parametrize("name", ["indicator_panel", "area_composite_score", "gender_gap", "universal_access_outlook"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_headline_reports_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(headlines, name)(spark, folder)
    expected = duck(folder, getattr(headlines, name.upper() + "_SQL"))
    if name == "indicator_panel":
        # Lists of values are compared entry by entry, with the same tolerance as other numbers.
        got = got.selectExpr("REF_AREA", "TIME_PERIOD", "n_indicators", "inline(indicators)")
        expected = expected.explode("indicators", ignore_index=True)
        for field in ("indicator", "value"):
            expected[field] = [entry[field] for entry in expected["indicators"]]
        expected = expected.drop(columns="indicators")
    assert_same_rows(got, expected, rel=1e-7)


def test_missing_and_junk_values_are_no_headlines(spark):
    rows = [("I", "A", 2000, None), ("I", "A", 2001, 4.0), ("I", "A", 2001, 4.0), ("I", "A", 2001, 7.0), ("I", "A", None, 1.0)]
    typed = spark.createDataFrame([(*r, "_T", "_T", "_T", "_Z") for r in rows],
                                  "INDICATOR string, REF_AREA string, TIME_PERIOD int, OBS_VALUE double, "
                                  "SEX string, AGE string, URBANISATION string, COMP_BREAKDOWN_1 string")
    assert [tuple(r) for r in ops.headline_values(typed).collect()] == [("I", "A", 2001, 5.5)]


def test_standing_counts_ties_half_and_can_be_reversed(spark):
    rows = [("I", "A", 2000, 9.0), ("I", "A", 2001, 1.0), ("I", "B", 2001, 2.0), ("I", "C", 1999, 2.0), ("J", "A", 2001, 5.0)]
    table = spark.createDataFrame(rows, HEADLINES)
    assert {r.REF_AREA: (r.n_indicators, r.score) for r in ops.composite_scores(table).collect()} == {
        "A": (1, 0.0), "B": (1, 0.75), "C": (1, 0.75)}
    assert {r.REF_AREA: r.score for r in ops.composite_scores(table, ("I",)).collect()} == {"A": 1.0, "B": 0.25, "C": 0.25}


def test_year_in_which_a_trend_reaches_the_goal(spark):
    series = {"met": [(2000, 100.0)], "single": [(2000, 50.0)], "falling": [(2000, 60.0), (2001, 50.0)],
              "exact": [(2000, 80.0), (2001, 90.0)], "between": [(2000, 80.0), (2001, 87.0)],
              "too slow": [(2000, 50.0), (2001, 50.1)], "last year": [(2000, 0.0), (2001, 1.0)],
              "odd period": [(-2000000000, 1.0), (-1999999999, 2.0)]}
    rows = [("I", area, *point) for area, points in series.items() for point in points]
    got = {r.REF_AREA: r.reach_year for r in ops.reach_years(spark.createDataFrame(rows, HEADLINES)).collect()}
    assert got == {"met": 2000, "single": None, "falling": None, "exact": 2002, "between": 2003, "too slow": None,
                   "last year": 2100, "odd period": -1999999901}

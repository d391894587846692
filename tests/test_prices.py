import datetime as dt

import pytest

from indicator_lake.operators import prices as ops
from indicator_lake.plans import prices
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["price_clean_bars", "price_daily_returns", "price_monthly_bars",
                                  "price_rolling_volatility", "price_gap_report", "price_history_job"])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_prices_match_sql(spark, request, which, name, tmp_path):
    d = request.getfixturevalue(which)
    kwargs = {"lake_root": str(tmp_path / "lake")} if name == "price_history_job" else {}
    got = getattr(prices, name)(spark, d, **kwargs)
    assert_same_rows(got, duck(d, getattr(prices, name.upper() + "_SQL")), rel=1e-9)


def test_weekdays_between(spark):
    from pyspark.sql import functions as F
    start = dt.date(2024, 1, 1)
    pairs = [(start + dt.timedelta(days=a), start + dt.timedelta(days=a + b)) for a in range(7) for b in range(20)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(ops.weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    want = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5) for a, b in pairs]
    assert got == want

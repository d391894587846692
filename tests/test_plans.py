"""Physical plans: filters reach the scan, scans read only needed columns, aggregation is partial."""
from indicator_lake.operators import prices
from indicator_lake.sources.landed import price_history


def plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ticker_extract_pushes_filters_to_the_scan(spark, sf0001):
    df = prices.history_range(price_history(spark, sf0001), "AAA", "2020-01-01", "2023-01-01")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(ts), EqualTo(symbol,AAA)" in plan
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan

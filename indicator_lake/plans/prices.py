"""Price history reports and the single-ticker extract job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prices
from ..sources import csv_io
from ..sources.landed import price_history
from .common import lake_for


def _bars(spark, source_dir):
    return prices.clean_bars(price_history(spark, source_dir))


def price_clean_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean daily bar per ticker and trading day."""
    return _bars(spark, source_dir)


_BARS_SQL = """
SELECT symbol, trade_date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.dividends, b.stock_splits
FROM (
  SELECT symbol, CAST(ts AS DATE) AS trade_date,
         arg_max({'open': open, 'high': high, 'low': low, 'close': close, 'adj_close': adj_close, 'volume': volume,
                  'dividends': dividends, 'stock_splits': stock_splits}, ts) AS b
  FROM (SELECT DISTINCT * FROM price_history) GROUP BY symbol, CAST(ts AS DATE)
)
"""
PRICE_CLEAN_BARS_SQL = _BARS_SQL


def price_daily_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily close-to-close return of every ticker."""
    return prices.daily_returns(_bars(spark, source_dir))


_RETURNS_SQL = f"""
SELECT symbol, trade_date, prev_date, close, prev_close, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret
FROM (SELECT symbol, trade_date, close, lag(trade_date) OVER w AS prev_date, lag(close) OVER w AS prev_close
      FROM ({_BARS_SQL}) b WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
WHERE prev_date IS NOT NULL
"""
PRICE_DAILY_RETURNS_SQL = _RETURNS_SQL


def price_monthly_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly open, high, low, close and volume per ticker."""
    return prices.monthly_bars(_bars(spark, source_dir))


PRICE_MONTHLY_BARS_SQL = f"""
SELECT symbol, date_trunc('month', trade_date)::DATE AS month, arg_min({{'o': open}}, trade_date).o AS open,
       max(high) AS high, min(low) AS low, arg_max({{'c': close}}, trade_date).c AS close, sum(volume)::BIGINT AS volume,
       count(*)::INTEGER AS n_days
FROM ({_BARS_SQL}) b GROUP BY symbol, date_trunc('month', trade_date)
"""


def price_rolling_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty-day rolling volatility of daily returns per ticker."""
    return prices.rolling_volatility(prices.daily_returns(_bars(spark, source_dir)), 20)


PRICE_ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, trade_date, mean_20, vol_20 FROM (
  SELECT symbol, trade_date, row_number() OVER w AS k,
         avg(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_20,
         stddev_samp(ret) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
  FROM ({_RETURNS_SQL}) r WHERE ret IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
) WHERE k >= 20
"""


def price_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekdays without a bar in each ticker's history."""
    return prices.gap_report(_bars(spark, source_dir))


PRICE_GAP_REPORT_SQL = f"""
WITH b AS ({_BARS_SQL}),
s AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
             count(*) FILTER (WHERE close IS NULL) AS n_null_close FROM b GROUP BY symbol),
d AS (SELECT symbol, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT s.symbol, first_date, last_date, n_days,
       (SELECT count(*) FROM d WHERE d.symbol = s.symbol AND isodow(d.day) <= 5
          AND NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = d.symbol AND b.trade_date = d.day)) AS n_missing,
       n_null_close
FROM s
"""


def first_symbol(history: DataFrame) -> str | None:
    """The byte-order first symbol (one value to the driver)."""
    return history.agg(F.min("symbol")).collect()[0][0]


def price_history_job(spark: SparkSession, source_dir: str, symbol: str | None = None,
                      start: str | None = "2020-01-01", end: str | None = "2023-01-01",
                      lake_root: str | None = None) -> DataFrame:
    """One ticker's daily history for an optional date range, saved as headered CSV."""
    lake = lake_for(spark, lake_root)
    history = price_history(spark, source_dir)
    symbol = symbol if symbol is not None else first_symbol(history)
    rows = prices.history_range(history, symbol, start, end)
    csv_io.write_csv(rows, lake.raw("price_history", symbol))
    return rows


PRICE_HISTORY_JOB_SQL = """
SELECT DISTINCT * FROM price_history
WHERE symbol = (SELECT min(symbol) FROM price_history)
  AND ts >= TIMESTAMP '2020-01-01' AND ts < TIMESTAMP '2023-01-01'
"""

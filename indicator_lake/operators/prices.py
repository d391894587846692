"""Daily price bars per ticker symbol.

Windows are partitioned by symbol, so one window partition holds one
symbol's history (about 250 bars a year), which does not grow with the
number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume", "dividends", "stock_splits")


def clean_bars(history: DataFrame) -> DataFrame:
    """One bar per (symbol, trade_date): the row with the greatest ts that day.

    Exact copies (equal symbol and ts) count once. A grouped max-by, so a day
    with many rows is reduced inside each task.
    """
    day = history.withColumn("trade_date", F.to_date("ts"))
    agg = day.groupBy("symbol", "trade_date").agg(F.max_by(F.struct(*BAR_VALUES), F.col("ts")).alias("_b"))
    return agg.select("symbol", "trade_date", *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUES])


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close return against the latest earlier bar with a close; null when that close is 0."""
    closed = bars.where(F.col("close").isNotNull()).select("symbol", "trade_date", "close")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    prev = closed.select("symbol", "trade_date", F.lag("trade_date").over(w).alias("prev_date"), "close",
                         F.lag("close").over(w).alias("prev_close"))
    ret = F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    return prev.where(F.col("prev_date").isNotNull()).select(
        "symbol", "trade_date", "prev_date", "close", "prev_close", ret.alias("ret"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Open of the first day, close of the last, high, low, summed volume and bar count per month."""
    m = bars.withColumn("month", F.trunc("trade_date", "month"))
    agg = m.groupBy("symbol", "month").agg(
        F.min(F.struct("trade_date", "open")).alias("_first"),
        F.max(F.struct("trade_date", "close")).alias("_last"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.count("*").cast("int").alias("n_days"))
    return agg.select("symbol", "month", F.col("_first.open").alias("open"), "high", "low",
                      F.col("_last.close").alias("close"), "volume", "n_days")


def rolling_volatility(returns: DataFrame, days: int = 20) -> DataFrame:
    """Sample deviation and mean of each return and the ``days - 1`` returns before it."""
    r = returns.where(F.col("ret").isNotNull())
    w = Window.partitionBy("symbol").orderBy("trade_date")
    frame = w.rowsBetween(-(days - 1), 0)
    out = r.select("symbol", "trade_date", F.row_number().over(w).alias("_k"),
                   F.avg("ret").over(frame).alias("mean_20"), F.stddev_samp("ret").over(frame).alias("vol_20"))
    return out.where(F.col("_k") >= days).select("symbol", "trade_date", "mean_20", "vol_20")


def weekdays_between(first, last):
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive (closed form)."""
    n = F.datediff(last, first) + 1
    w0 = (F.dayofweek(first) + 5) % 7  # Monday 0 .. Sunday 6
    r = n % 7
    extra = F.greatest(F.lit(0), F.least(w0 + r, F.lit(5)) - w0) + F.greatest(F.lit(0), w0 + r - 7)
    return (F.floor(n / 7) * 5 + extra).cast("long")


def gap_report(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last date, bars, weekdays without a bar, bars without a close."""
    weekday = ((F.dayofweek("trade_date") + 5) % 7) < 5
    agg = bars.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count("*").alias("n_days"), F.count(F.when(weekday, 1)).alias("_wd"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("n_null_close"))
    return agg.select("symbol", "first_date", "last_date", "n_days",
                      (weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("_wd")).alias("n_missing"),
                      "n_null_close")


def history_range(history: DataFrame, symbol: str, start=None, end=None) -> DataFrame:
    """One symbol's rows with ``start <= ts < end`` (either bound may be None), exact copies once."""
    cond = F.col("symbol") == F.lit(symbol)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    return history.where(cond).dropDuplicates(["symbol", "ts"])

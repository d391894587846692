"""Headline values: one figure per indicator, area and year, and comparisons built on them.

The headline rows of an indicator are those for the whole population and all
products. Rows without a usable value are left out here, not zero-filled, so no
comparison rests on an unreported figure. A cell's value is the mean of its
distinct values, which exact repeats cannot change.

Windows hold at most one row per area; lists at most one entry per indicator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTALS = {"SEX": "_T", "AGE": "_T", "URBANISATION": "_T", "COMP_BREAKDOWN_1": "_Z"}
LAST_YEAR = 2100


def usable_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that have both a period and a value; ``typed`` must not be zero-filled."""
    return typed.where(F.col("TIME_PERIOD").isNotNull() & F.col("OBS_VALUE").isNotNull())


def headline_values(typed: DataFrame) -> DataFrame:
    """(INDICATOR, REF_AREA, TIME_PERIOD, value) from the rows for everyone and all products."""
    keys = ["INDICATOR", "REF_AREA", "TIME_PERIOD"]
    rows = usable_rows(typed)
    for column, total in TOTALS.items():
        rows = rows.where(F.col(column) == total)
    return rows.select(*keys, "OBS_VALUE").distinct().groupBy(*keys).agg(F.avg("OBS_VALUE").alias("value"))


def panel(headlines: DataFrame) -> DataFrame:
    """Per area and year, the indicators reported there with their values, by code."""
    entry = F.struct(F.col("INDICATOR").alias("indicator"), "value")
    rows = headlines.groupBy("REF_AREA", "TIME_PERIOD").agg(F.sort_array(F.collect_list(entry)).alias("indicators"))
    return rows.select("REF_AREA", "TIME_PERIOD", F.size("indicators").alias("n_indicators"), "indicators")


def composite_scores(headlines: DataFrame, lower_is_better: tuple[str, ...] = ()) -> DataFrame:
    """Mean standing of each area over all indicators, from 0 (lowest everywhere) to 1 (highest).

    An area enters an indicator with its latest value. Its standing is the share
    of the other areas that it exceeds, equal ones counted half; for indicators
    in ``lower_is_better``, the share that exceed it. Indicators that only one
    area reports say nothing and are left out.
    """
    latest = headlines.groupBy("INDICATOR", "REF_AREA").agg(F.max_by("value", "TIME_PERIOD").alias("value"))
    peers = Window.partitionBy("INDICATOR")
    ordered = peers.orderBy("value")
    equal = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    placed = latest.select("INDICATOR", "REF_AREA", (F.rank().over(ordered) - 1).alias("below"),
                           (F.count("*").over(equal) - 1).alias("equal"), (F.count("*").over(peers) - 1).alias("others"))
    standing = (F.col("below") + F.col("equal") / 2) / F.col("others")
    if lower_is_better:
        standing = F.when(F.col("INDICATOR").isin(*lower_is_better), 1 - standing).otherwise(standing)
    return placed.where("others > 0").groupBy("REF_AREA").agg(
        F.count("*").alias("n_indicators"), F.avg(standing).alias("score"))


def gender_gaps(typed: DataFrame) -> DataFrame:
    """Women's and men's value of every cell that has both, their difference and ratio (null when men's is 0)."""
    keys = ["INDICATOR", "REF_AREA", "AGE", "URBANISATION", "COMP_BREAKDOWN_1", "TIME_PERIOD"]
    values = usable_rows(typed).where(F.col("SEX").isin("F", "M")).select(*keys, "SEX", "OBS_VALUE").distinct()

    def mean_of(sex: str) -> Column:
        return F.avg(F.when(F.col("SEX") == sex, F.col("OBS_VALUE")))

    both = values.groupBy(*keys).agg(mean_of("F").alias("female"), mean_of("M").alias("male")).where(
        "female is not null and male is not null")
    return both.withColumns({"gap": F.col("female") - F.col("male"),
                             "ratio": F.when(F.col("male") != 0, F.col("female") / F.col("male"))})


def reach_years(headlines: DataFrame, goal: float = 100.0) -> DataFrame:
    """Latest value and linear trend per indicator and area, and the year in which the trend reaches ``goal``.

    The trend starts from the latest value. ``reach_year`` is the latest period
    where the goal is met already, and null where the trend does not reach it
    by ``LAST_YEAR`` or there is none.
    """
    # Years are counted from the latest, so the sums stay exact for whole numbers and a trend that meets the goal
    # exactly at the end of a year is not moved to the next one by rounding.
    keys = ["INDICATOR", "REF_AREA"]
    latest = F.max("TIME_PERIOD").over(Window.partitionBy(*keys))
    rows = headlines.withColumn("x", F.col("TIME_PERIOD").cast("double") - latest)
    x, y, n = F.sum("x"), F.sum("value"), F.count("*")
    slope = (n * F.sum(F.col("x") * F.col("value")) - x * y) / (n * F.sum(F.col("x") * F.col("x")) - x * x)
    series = rows.groupBy(*keys).agg(
        F.max("TIME_PERIOD").alias("latest_period"), F.max_by("value", "TIME_PERIOD").alias("latest_value"),
        F.when(n > 1, slope).alias("slope"))
    latest, value, slope = F.col("latest_period"), F.col("latest_value"), F.col("slope")
    series = series.withColumn("_years", F.when(slope > 0, F.greatest(F.ceil((goal - value) / slope), F.lit(1))))

    # The division can round to either side of a whole year, so its neighbours are tried too.
    tried = F.filter(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.col("_years") + d),
                     lambda n: (n >= 1) & (value + slope * n >= goal))
    year = latest + F.try_element_at(tried, F.lit(1))
    soon = F.col("_years") <= LAST_YEAR + 1 - latest.cast("long")
    return series.select("INDICATOR", "REF_AREA", "latest_period", "latest_value", "slope",
                         F.when(value >= goal, latest).when(soon & (year <= LAST_YEAR), year).cast("int").alias("reach_year"))

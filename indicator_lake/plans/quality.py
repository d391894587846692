"""Catalogue and data-quality reports over raw observations.

``indicator_catalog`` describes every indicator as landed: its unit, how many
areas and series report it, over which years, and how much of it is
estimated or flagged latest. ``area_quality_report`` shows, per area, how
much of what it reports is usable after typing. ``zero_fill_impact`` shows
what counting missing values as zero does to the areas' means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.values import JUNK, MISSING, parse_period, parse_value, value_outcome
from ..sources.landed import raw_observations
from .common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL, VALUE_OUTCOME_SQL

# Means that differ by no more than this share of their size differ by rounding.
ROUNDING = 1e-12

_BREAKDOWNS = ("REF_AREA", "SEX", "AGE", "URBANISATION", "COMP_BREAKDOWN_1")


def _series_key():
    """One text key per (area, breakdown), each part length-prefixed so nulls and values never collide."""
    return F.concat_ws("|", *[F.when(F.col(c).isNull(), F.lit("~")).otherwise(
        F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c))) for c in _BREAKDOWNS])


def indicator_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (dataset, indicator): unit, rows, usable values, areas, series, year span, estimated and latest rows."""
    raw = raw_observations(spark, source_dir, ["DATABASE_ID", "INDICATOR", *_BREAKDOWNS, "UNIT_MEASURE",
                                               "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "LATEST_DATA"])
    v = parse_value("OBS_VALUE")
    p = parse_period("TIME_PERIOD")
    usable_p = F.when(v.isNotNull(), p)
    # First one row per (indicator, series, unit), then distinct counts over
    # that much smaller table instead of over raw rows.
    per_series = raw.groupBy("DATABASE_ID", "INDICATOR", "REF_AREA", _series_key().alias("_s"), "UNIT_MEASURE").agg(
        F.count("*").alias("_rows"), F.count(v).alias("_values"),
        F.min(usable_p).alias("_first"), F.max(usable_p).alias("_last"),
        F.count(F.when(F.col("OBS_STATUS") == "E", 1)).alias("_est"),
        F.count(F.when(F.col("LATEST_DATA") == "True", 1)).alias("_latest"))
    return per_series.groupBy("DATABASE_ID", "INDICATOR").agg(
        F.min("UNIT_MEASURE").alias("unit"),
        F.countDistinct("UNIT_MEASURE").alias("n_units"),
        F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_values").cast("long").alias("n_values"),
        F.countDistinct("REF_AREA").alias("n_areas"),
        F.countDistinct("_s").alias("n_series"),
        F.min("_first").alias("first_period"),
        F.max("_last").alias("last_period"),
        F.sum("_est").cast("long").alias("n_estimated"),
        F.sum("_latest").cast("long").alias("n_latest"),
    )


INDICATOR_CATALOG_SQL = f"""
SELECT DATABASE_ID, INDICATOR, min(UNIT_MEASURE) AS unit, count(DISTINCT UNIT_MEASURE) AS n_units, count(*) AS n_rows,
       count(v) AS n_values, count(DISTINCT REF_AREA) AS n_areas,
       count(DISTINCT (REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1)) AS n_series,
       min(CASE WHEN v IS NOT NULL THEN p END) AS first_period, max(CASE WHEN v IS NOT NULL THEN p END) AS last_period,
       count(*) FILTER (WHERE OBS_STATUS = 'E') AS n_estimated, count(*) FILTER (WHERE LATEST_DATA = 'True') AS n_latest
FROM (SELECT *, {PARSED_VALUE_SQL} AS v, {PARSED_PERIOD_SQL} AS p FROM raw_observations)
GROUP BY DATABASE_ID, INDICATOR
"""


def area_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: rows, indicators, missing and junk values, bad periods, usable rows and year span."""
    raw = raw_observations(spark, source_dir, ["REF_AREA", "INDICATOR", "TIME_PERIOD", "OBS_VALUE"])
    outcome = value_outcome("OBS_VALUE")
    p = parse_period("TIME_PERIOD")
    usable = p.isNotNull() & (outcome != JUNK)
    return raw.groupBy("REF_AREA").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("INDICATOR").alias("n_indicators"),
        F.count(F.when(outcome == MISSING, 1)).alias("n_missing"),
        F.count(F.when(outcome == JUNK, 1)).alias("n_junk"),
        F.count(F.when(p.isNull(), 1)).alias("n_bad_period"),
        F.count(F.when(usable, 1)).alias("n_usable"),
        F.min(F.when(usable, p)).alias("first_period"),
        F.max(F.when(usable, p)).alias("last_period"),
    ).withColumn("usable_share", F.col("n_usable") / F.col("n_rows"))


AREA_QUALITY_REPORT_SQL = f"""
SELECT REF_AREA, count(*) AS n_rows, count(DISTINCT INDICATOR) AS n_indicators,
       count(*) FILTER (WHERE o = 'missing') AS n_missing, count(*) FILTER (WHERE o = 'junk') AS n_junk,
       count(*) FILTER (WHERE p IS NULL) AS n_bad_period, count(*) FILTER (WHERE p IS NOT NULL AND o <> 'junk') AS n_usable,
       min(CASE WHEN p IS NOT NULL AND o <> 'junk' THEN p END) AS first_period,
       max(CASE WHEN p IS NOT NULL AND o <> 'junk' THEN p END) AS last_period,
       (count(*) FILTER (WHERE p IS NOT NULL AND o <> 'junk')) / count(*) AS usable_share
FROM (SELECT REF_AREA, INDICATOR, {VALUE_OUTCOME_SQL} AS o, {PARSED_PERIOD_SQL} AS p FROM raw_observations)
GROUP BY REF_AREA
"""


def zero_fill_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far counting missing values as zero moves each area's mean and its place within the dataset."""
    raw = raw_observations(spark, source_dir, ["REF_AREA", "DATABASE_ID", "OBS_VALUE"])
    keys, value = ["REF_AREA", "DATABASE_ID"], parse_value("OBS_VALUE")
    areas = raw.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count_if(value_outcome("OBS_VALUE") == MISSING).alias("n_missing"),
        F.count(value).alias("n"), F.sum(value).alias("total"), F.avg(F.abs(value)).alias("size"))
    # One sum serves both means, so they are the same where nothing is missing.
    areas = areas.withColumns({"avg_filled": F.when(F.col("n") > 0, F.col("total") / F.col("n")),
                               "avg_reported": F.when(F.col("n") > F.col("n_missing"), F.col("total") / (F.col("n") - F.col("n_missing")))})

    def place(mean: str) -> Column:
        """1 and the number of areas with a greater mean; a window holds one row per area."""
        ordered = Window.partitionBy("DATABASE_ID").orderBy(F.col(mean).desc_nulls_last())
        before = F.lag(mean).over(ordered)
        return F.struct(F.row_number().over(ordered).alias("turn"),
                        F.coalesce(before - F.col(mean) <= ROUNDING * F.greatest("size", F.abs(before)), F.lit(False)).alias("tied"))

    placed = areas.withColumns({"f": place("avg_filled"), "r": place("avg_reported")})

    def rank(mean: str, at: str) -> Column:
        # Equal means share the turn of the first of them.
        upto = Window.partitionBy("DATABASE_ID").orderBy(f"{at}.turn").rowsBetween(Window.unboundedPreceding, 0)
        return F.when(F.col(mean).isNotNull(), F.max(F.when(~F.col(f"{at}.tied"), F.col(f"{at}.turn"))).over(upto)).cast("int")

    return placed.select(*keys, "n_rows", "n_missing", "avg_filled", "avg_reported",
                         rank("avg_filled", "f").alias("rank_filled"), rank("avg_reported", "r").alias("rank_reported"))


ZERO_FILL_IMPACT_SQL = f"""
WITH a AS (
  SELECT REF_AREA, DATABASE_ID, count(*) AS n_rows, count(*) FILTER (WHERE o = 'missing') AS n_missing,
         avg(v) AS avg_filled, avg(v) FILTER (WHERE o = 'number') AS avg_reported
  FROM (SELECT *, {PARSED_VALUE_SQL} AS v, {VALUE_OUTCOME_SQL} AS o FROM raw_observations) GROUP BY ALL)
SELECT a.*, CASE WHEN avg_filled IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM a b WHERE b.DATABASE_ID IS NOT DISTINCT FROM a.DATABASE_ID
              AND b.avg_filled > a.avg_filled + {ROUNDING} * abs(a.avg_filled)) AS INTEGER) END AS rank_filled,
       CASE WHEN avg_reported IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM a b WHERE b.DATABASE_ID IS NOT DISTINCT FROM a.DATABASE_ID
              AND b.avg_reported > a.avg_reported + {ROUNDING} * abs(a.avg_reported)) AS INTEGER) END AS rank_reported
FROM a
"""

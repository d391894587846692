"""Reports on headline values: the area-by-year panel, composite scores, gender gaps and access outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import typed_observations
from ..operators import headlines
from ..sources.landed import raw_observations
from .common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL

ENERGY_DATASET = "WB_SE4ALL"
_BREAKDOWNS = ("INDICATOR", *headlines.TOTALS)


def reported_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw observations typed without zero-filling, with indicator and breakdowns."""
    raw = raw_observations(spark, source_dir, ["DATABASE_ID", "TIME_PERIOD", "OBS_VALUE", "REF_AREA", *_BREAKDOWNS])
    return typed_observations(raw, keep=_BREAKDOWNS, fill=None)


_REPORTED_SQL = f"""
SELECT * FROM (
  SELECT DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, {PARSED_PERIOD_SQL} AS TIME_PERIOD,
         CASE WHEN NOT regexp_matches(OBS_VALUE, '^\\s*$') THEN {PARSED_VALUE_SQL} END AS v
  FROM raw_observations)
WHERE TIME_PERIOD IS NOT NULL AND v IS NOT NULL
"""


def _headline_sql(condition: str = "true") -> str:
    return f"""
SELECT INDICATOR, REF_AREA, TIME_PERIOD, avg(DISTINCT v) AS value FROM ({_REPORTED_SQL}) r
WHERE SEX = '_T' AND AGE = '_T' AND URBANISATION = '_T' AND COMP_BREAKDOWN_1 = '_Z' AND {condition}
GROUP BY ALL
"""


def indicator_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-by-year panel with all headline indicators side by side, for models and comparisons."""
    return headlines.panel(headlines.headline_values(reported_rows(spark, source_dir)))


INDICATOR_PANEL_SQL = f"""
SELECT REF_AREA, TIME_PERIOD, CAST(count(*) AS INTEGER) AS n_indicators,
       list({{'indicator': INDICATOR, 'value': value}} ORDER BY INDICATOR) AS indicators
FROM ({_headline_sql()}) h GROUP BY ALL
"""


def area_composite_score(spark: SparkSession, source_dir: str, lower_is_better: tuple[str, ...] = ()) -> DataFrame:
    """Overall standing of each area on one scale, since pooled means mix years, tonnes and percentages."""
    return headlines.composite_scores(headlines.headline_values(reported_rows(spark, source_dir)), lower_is_better)


AREA_COMPOSITE_SCORE_SQL = f"""
WITH latest AS (
  SELECT INDICATOR, REF_AREA, arg_max(value, TIME_PERIOD) AS value FROM ({_headline_sql()}) h GROUP BY ALL
)
SELECT REF_AREA, count(*) AS n_indicators, avg(standing) AS score
FROM (
  SELECT a.INDICATOR, a.REF_AREA,
         sum(CASE WHEN b.value < a.value THEN 1.0 WHEN b.value = a.value THEN 0.5 ELSE 0.0 END) / count(*) AS standing
  FROM latest a JOIN latest b ON a.INDICATOR = b.INDICATOR AND a.REF_AREA <> b.REF_AREA
  GROUP BY ALL
) GROUP BY REF_AREA
"""


def gender_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference between women and men for every indicator reported by sex."""
    return headlines.gender_gaps(reported_rows(spark, source_dir))


GENDER_GAP_SQL = f"""
WITH cells AS (
  SELECT INDICATOR, REF_AREA, AGE, URBANISATION, COMP_BREAKDOWN_1, TIME_PERIOD,
         avg(DISTINCT v) FILTER (WHERE SEX = 'F') AS female, avg(DISTINCT v) FILTER (WHERE SEX = 'M') AS male
  FROM ({_REPORTED_SQL}) r GROUP BY ALL
)
SELECT *, female - male AS gap, CASE WHEN male <> 0 THEN female / male END AS ratio
FROM cells WHERE female IS NOT NULL AND male IS NOT NULL
"""


def universal_access_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each area reaches universal access if its trend continues; energy values are shares of the population."""
    rows = reported_rows(spark, source_dir).where(F.col("DATABASE_ID") == ENERGY_DATASET)
    return headlines.reach_years(headlines.headline_values(rows))


UNIVERSAL_ACCESS_OUTLOOK_SQL = f"""
WITH s AS (
  SELECT INDICATOR, REF_AREA, max(TIME_PERIOD) AS latest_period, arg_max(value, TIME_PERIOD) AS latest_value,
         CASE WHEN count(*) > 1 THEN (count(*) * sum(x * value) - sum(x) * sum(value)) / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS slope
  FROM (SELECT *, CAST(TIME_PERIOD - max(TIME_PERIOD) OVER (PARTITION BY INDICATOR, REF_AREA) AS DOUBLE) AS x
        FROM ({_headline_sql(f"DATABASE_ID = '{ENERGY_DATASET}'")}) h)
  GROUP BY INDICATOR, REF_AREA
)
SELECT *, CAST(CASE WHEN latest_value >= 100 THEN latest_period
                    ELSE list_filter(range(latest_period + 1, {headlines.LAST_YEAR + 1}),
                                     lambda y: latest_value + slope * (y - latest_period) >= 100)[1] END AS INTEGER) AS reach_year
FROM s
"""

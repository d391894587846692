"""Shared inputs of the jobs: the lake of a run and typed raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.values import typed_observations
from ..lake import Lake
from ..runtime import scratch_path
from ..sources.landed import raw_observations


def lake_for(spark: SparkSession, lake_root: str | None) -> Lake:
    return Lake(lake_root) if lake_root else Lake(scratch_path(spark, "lake"))


def trusted_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw observations typed to the four trusted columns, missing values zero-filled."""
    raw = raw_observations(spark, source_dir, ["DATABASE_ID", "TIME_PERIOD", "OBS_VALUE", "REF_AREA"])
    return typed_observations(raw)


def typed_rows_with(spark: SparkSession, source_dir: str, keep: tuple[str, ...]) -> DataFrame:
    """Typed trusted columns plus the raw ``keep`` columns as text."""
    raw = raw_observations(spark, source_dir, ["DATABASE_ID", "TIME_PERIOD", "OBS_VALUE", "REF_AREA", *keep])
    return typed_observations(raw, keep=keep)


# Cross-check SQL (DuckDB dialect) for the typing rules, over a table or view
# named raw_observations. Query modules build their cross-check SQL on it.
PARSED_VALUE_SQL = (
    "CASE WHEN OBS_VALUE IS NULL OR regexp_matches(OBS_VALUE, '^\\s*$') THEN 0.0 "
    "WHEN regexp_matches(regexp_replace(OBS_VALUE, '^\\s+|\\s+$', '', 'g'), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
    "THEN CAST(regexp_replace(OBS_VALUE, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
PARSED_PERIOD_SQL = (
    "CASE WHEN regexp_matches(TIME_PERIOD, '^\\s*[+-]?\\d+\\s*$') "
    "THEN TRY_CAST(trim(TIME_PERIOD) AS INTEGER) END"
)
VALUE_OUTCOME_SQL = (
    "CASE WHEN OBS_VALUE IS NULL OR regexp_matches(OBS_VALUE, '^\\s*$') THEN 'missing' "
    "WHEN regexp_matches(regexp_replace(OBS_VALUE, '^\\s+|\\s+$', '', 'g'), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
    "THEN 'number' ELSE 'junk' END"
)
TRUSTED_ROWS_SQL = f"""
SELECT DATABASE_ID, {PARSED_PERIOD_SQL} AS TIME_PERIOD, {PARSED_VALUE_SQL} AS OBS_VALUE, REF_AREA
FROM raw_observations
"""
# Series rows: typed period and value with the series columns, nulls dropped;
# period values: the mean of a series' rows per period. The dataset variant
# also keeps DATABASE_ID in the grouping.
_SERIES_ROWS_SQL = f"""
  SELECT DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1,
         {PARSED_PERIOD_SQL} AS TIME_PERIOD, {PARSED_VALUE_SQL} AS OBS_VALUE
  FROM raw_observations
"""
SERIES_VALUES_SQL = f"""
SELECT INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, TIME_PERIOD, avg(OBS_VALUE) AS value
FROM ({_SERIES_ROWS_SQL}) r
WHERE TIME_PERIOD IS NOT NULL AND OBS_VALUE IS NOT NULL
GROUP BY ALL
"""
SERIES_VALUES_BY_DATASET_SQL = f"""
SELECT DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, TIME_PERIOD, avg(OBS_VALUE) AS value
FROM ({_SERIES_ROWS_SQL}) r
WHERE TIME_PERIOD IS NOT NULL AND OBS_VALUE IS NOT NULL
GROUP BY ALL
"""

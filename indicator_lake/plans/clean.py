"""Clean job and raw-data quality reports.

The clean job turns raw observations into trusted rows: the four fixed
columns ``DATABASE_ID, TIME_PERIOD, OBS_VALUE, REF_AREA``, typed, with
missing values zero-filled and junk values null. Rows are never deduplicated
or filtered here; the reports below measure what the raw zone holds instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import parse_value, typed_observations
from ..lake import RAW_OBSERVATION_COLUMNS, TRUSTED_COLUMNS, TRUSTED_SCHEMA, Lake
from ..operators import cleaning
from ..sources import csv_io
from ..sources.landed import raw_observations
from .common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL, TRUSTED_ROWS_SQL, VALUE_OUTCOME_SQL, lake_for

TRUSTED_SQL = TRUSTED_ROWS_SQL


def clean(raw: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Raw observation rows to trusted rows.

    Missing values are zero-filled before any profiling. ``extra_columns``
    asks to keep more raw columns; those that turn out constant (at most one
    distinct non-null value) are dropped, with ``DATABASE_ID`` and the four
    trusted columns always kept. Without extra columns nothing is profiled:
    the four trusted columns are kept even when constant.
    """
    typed = typed_observations(raw, keep=tuple(extra_columns))
    if extra_columns:
        typed, _ = cleaning.drop_constant_columns(
            typed, protect=("DATABASE_ID", *TRUSTED_COLUMNS), columns=list(extra_columns))
    return typed


def write_trusted(df: DataFrame, lake: Lake) -> None:
    """Write trusted rows, one folder per dataset; each dataset present replaces its previous folder.

    Folders are named by a copy of the dataset column, and DATABASE_ID itself
    stays in the files, so every value (an empty one included) reads back as
    it was written. Rows with a ``dataset`` column of their own go by that.
    """
    named = df if "dataset" in df.columns else df.withColumn("dataset", F.col("DATABASE_ID"))
    w = (named.write.mode("overwrite").partitionBy("dataset")
         .option("partitionOverwriteMode", "dynamic"))
    if lake.trusted_format == "csv":
        w.options(**csv_io.WRITE_OPTIONS).csv(lake.trusted_observations)
    else:
        w.parquet(lake.trusted_observations)


def read_trusted(spark: SparkSession, lake: Lake) -> DataFrame:
    """All trusted datasets as one table (``UNION ALL`` of the dataset folders)."""
    r = spark.read.schema(TRUSTED_SCHEMA).option("basePath", lake.trusted_observations)
    if lake.trusted_format == "csv":
        df = r.options(**csv_io.READ_OPTIONS).csv(lake.trusted_observations)
    else:
        df = r.parquet(lake.trusted_observations)
    return df.select(*TRUSTED_COLUMNS)


def run_clean(spark: SparkSession, raw: DataFrame, lake: Lake) -> DataFrame:
    write_trusted(clean(raw), lake)
    return read_trusted(spark, lake)


def clean_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw observations of all datasets to the trusted zone; returns the trusted rows."""
    lake = lake_for(spark, lake_root)
    return run_clean(spark, raw_observations(spark, source_dir), lake)


def clean_landed(spark: SparkSession, lake: Lake, datasets: list[str] | None = None) -> DataFrame:
    """Observations that ingest rounds landed, to the trusted zone: of some datasets, or of all.

    Folders go by the dataset requested. Those of other datasets stay as they
    are. Returns the trusted rows of the datasets cleaned, each with its ``dataset``.
    """
    columns = ("dataset", *TRUSTED_COLUMNS)
    parts = [typed_observations(raw, keep=("dataset",)).select(*columns)
             for raw in csv_io.read_partitions_by_name(spark, lake.raw("observations"), "dataset", datasets)]
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField("dataset", T.StringType()), *TRUSTED_SCHEMA.fields]))
    rows = reduce(DataFrame.unionByName, parts)
    write_trusted(rows, lake)
    schema = T.StructType([*TRUSTED_SCHEMA.fields, T.StructField("dataset", T.StringType())])
    reader = spark.read.schema(schema)
    back = (reader.options(**csv_io.READ_OPTIONS).csv(lake.trusted_observations) if lake.trusted_format == "csv"
            else reader.parquet(lake.trusted_observations))
    if datasets is not None:
        back = back.where(F.col("dataset").isin(datasets))
    return back.select(*columns)


# Reports ------------------------------------------------------------------

def distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null values and nulls of every raw column."""
    return cleaning.column_profile(raw_observations(spark, source_dir))


DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, count(*) - count({c}) AS n_null FROM raw_observations"
    for c in RAW_OBSERVATION_COLUMNS
)


def drop_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which raw columns carry no information once OBS_VALUE is typed and zero-filled."""
    raw = raw_observations(spark, source_dir)
    typed = raw.withColumn("OBS_VALUE", parse_value("OBS_VALUE"))
    return cleaning.constant_column_decisions(typed, protect=("DATABASE_ID",))


DROP_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, n AS n_distinct, (n <= 1 AND '{c}' <> 'DATABASE_ID') AS dropped "
    f"FROM (SELECT count(DISTINCT {PARSED_VALUE_SQL if c == 'OBS_VALUE' else c}) AS n FROM raw_observations)"
    for c in RAW_OBSERVATION_COLUMNS
)


def obs_value_parse_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How raw values parse per dataset: numbers, missing (zero-filled) and junk (null)."""
    return cleaning.value_parse_report(raw_observations(spark, source_dir, ["DATABASE_ID", "OBS_VALUE"]))


OBS_VALUE_PARSE_REPORT_SQL = f"""
SELECT DATABASE_ID, outcome, count(*) AS n_rows,
       count(DISTINCT OBS_VALUE) + max(CASE WHEN OBS_VALUE IS NULL THEN 1 ELSE 0 END) AS n_texts
FROM (SELECT DATABASE_ID, OBS_VALUE, {VALUE_OUTCOME_SQL} AS outcome FROM raw_observations)
GROUP BY DATABASE_ID, outcome
"""


def duplicate_observation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated raw rows per dataset."""
    return cleaning.duplicate_row_report(raw_observations(spark, source_dir))


DUPLICATE_OBSERVATION_REPORT_SQL = f"""
SELECT DATABASE_ID, sum(c) AS n_rows, count(*) AS n_distinct_rows, sum(c) - count(*) AS n_extra_copies,
       count(*) FILTER (WHERE c > 1) AS n_repeated
FROM (SELECT {', '.join(RAW_OBSERVATION_COLUMNS)}, count(*) AS c FROM raw_observations GROUP BY ALL)
GROUP BY DATABASE_ID
"""


def conflicting_observation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observation cells reported with more than one value."""
    return cleaning.conflicting_cells(raw_observations(spark, source_dir))


CONFLICTING_OBSERVATION_REPORT_SQL = f"""
SELECT DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, TIME_PERIOD,
       count(*) AS n_rows,
       count(DISTINCT OBS_VALUE) + max(CASE WHEN OBS_VALUE IS NULL THEN 1 ELSE 0 END) AS n_values,
       min({PARSED_VALUE_SQL}) AS min_value, max({PARSED_VALUE_SQL}) AS max_value
FROM raw_observations
GROUP BY DATABASE_ID, INDICATOR, REF_AREA, SEX, AGE, URBANISATION, COMP_BREAKDOWN_1, TIME_PERIOD
HAVING count(DISTINCT OBS_VALUE) + max(CASE WHEN OBS_VALUE IS NULL THEN 1 ELSE 0 END) > 1
"""


def observation_quarantine(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw rows unfit for analysis with the reason, written beside the trusted zone."""
    lake = lake_for(spark, lake_root)
    q = cleaning.quarantine_rows(raw_observations(
        spark, source_dir, ["DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE"]))
    q.write.mode("overwrite").partitionBy("reason").parquet(lake.quarantine)
    back = spark.read.schema(q.schema).parquet(lake.quarantine)  # there may be no file to take it from
    return back.select("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "reason")


OBSERVATION_QUARANTINE_SQL = f"""
SELECT DATABASE_ID, INDICATOR, REF_AREA, TIME_PERIOD, OBS_VALUE,
       CASE WHEN TIME_PERIOD IS NULL OR NOT regexp_matches(TIME_PERIOD, '^[0-9]{{4}}$') THEN 'bad_period'
            WHEN ({VALUE_OUTCOME_SQL}) = 'junk' THEN 'bad_value' END AS reason
FROM raw_observations
WHERE TIME_PERIOD IS NULL OR NOT regexp_matches(TIME_PERIOD, '^[0-9]{{4}}$') OR ({VALUE_OUTCOME_SQL}) = 'junk'
"""


def dedup_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted rows without the exact copies that re-landed files added."""
    return typed_observations(cleaning.distinct_rows(raw_observations(spark, source_dir)))


DEDUP_OBSERVATIONS_SQL = f"""
SELECT DATABASE_ID, {PARSED_PERIOD_SQL} AS TIME_PERIOD, {PARSED_VALUE_SQL} AS OBS_VALUE, REF_AREA
FROM (SELECT DISTINCT * FROM raw_observations)
"""


def raw_csv_roundtrip(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land raw observations as headered CSV and read them back as text, header checked."""
    lake = lake_for(spark, lake_root)
    path = lake.raw("observations_csv")
    csv_io.write_csv(raw_observations(spark, source_dir, list(RAW_OBSERVATION_COLUMNS)), path)
    return csv_io.read_csv(spark, path, schema=csv_io.text_schema(RAW_OBSERVATION_COLUMNS), multiline=True)


RAW_CSV_ROUNDTRIP_SQL = f"SELECT {', '.join(RAW_OBSERVATION_COLUMNS)} FROM raw_observations"

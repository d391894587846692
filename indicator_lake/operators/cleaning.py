"""Profiling, typing and quality reports over raw observation rows.

Every report here is one scan of the raw table followed by aggregations over
shrinking data: rows are first combined per (key, value) inside each task, so
neither a hot value nor a hot key reaches one task whole. Only reports that
compare whole rows deal them out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import FOUR_DIGIT_YEAR_PATTERN, JUNK, parse_value, value_outcome
from ..lake import CELL_KEYS, RAW_OBSERVATION_COLUMNS


# Whole rows are compared in tasks of about this many, so that the memory of a task does not grow with the table.
ROWS_PER_TASK = 500_000


def _dealt(raw: DataFrame, columns) -> DataFrame:
    """Rows dealt so that equal ones meet in one task.

    Nearly all rows differ, so combining them before the shuffle would only
    hold a whole piece of a file in memory.
    """
    return raw.repartition(1 + raw.count() // ROWS_PER_TASK, *columns)


def fill_missing(df: DataFrame, fills: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) with the given values."""
    return df.fillna(fills)


def _as_text(df: DataFrame, c: str):
    """A column as text for exact distinct counting; -0.0 and 0.0 are one value."""
    dt = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(col == 0, F.lit("0.0")).otherwise(col.cast("string"))
    if isinstance(dt, T.StringType):
        return col
    return col.cast("string")


def column_profile(df: DataFrame, columns=None) -> DataFrame:
    """Per column: exact count of distinct non-null values and count of nulls.

    One scan whatever the column count: each row is unpivoted into
    (column_name, value) pairs, combined per pair inside each task, then
    counted per column. Text is compared exactly.
    """
    cols = list(columns or df.columns)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in cols
    ]))
    long = df.select(pairs.alias("_p")).select("_p.column_name", "_p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("_c"))
    prof = per_value.groupBy("column_name").agg(
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("n_null"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(prof, "column_name", "left").select(
        "column_name",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
    )


def constant_column_decisions(df: DataFrame, protect=("DATABASE_ID",), columns=None) -> DataFrame:
    """One row per column: n_distinct and whether it is dropped.

    A column is dropped when it has at most one distinct non-null value (so
    all-null and one-value-plus-nulls columns both go), unless protected.
    """
    prof = column_profile(df, columns)
    return prof.select(
        "column_name", "n_distinct",
        ((F.col("n_distinct") <= 1) & ~F.col("column_name").isin(list(protect))).alias("dropped"),
    )


def drop_constant_columns(df: DataFrame, protect=("DATABASE_ID",), columns=None) -> tuple[DataFrame, DataFrame]:
    """Drop columns carrying no information; returns (table, decisions).

    Only the decision rows, one per column, reach the driver.
    """
    decisions = constant_column_decisions(df, protect, columns).persist()
    dropped = [r.column_name for r in decisions.where("dropped").select("column_name").collect()]
    return df.drop(*dropped), decisions


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the schema's columns, in order and cast; a missing column raises."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def value_parse_report(raw: DataFrame) -> DataFrame:
    """Per dataset and parse outcome: rows and distinct raw texts (null is one text)."""
    per_text = raw.groupBy("DATABASE_ID", value_outcome("OBS_VALUE").alias("outcome"), "OBS_VALUE").agg(
        F.count("*").alias("_c"))
    return per_text.groupBy("DATABASE_ID", "outcome").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count("*").alias("n_texts"))


def duplicate_row_report(raw: DataFrame, group: str = "DATABASE_ID", columns=RAW_OBSERVATION_COLUMNS) -> DataFrame:
    """Per dataset: rows, distinct rows, extra copies and rows occurring more than once.

    Rows are equal when every column is equal, null equal to null.
    """
    per_row = _dealt(raw, columns).groupBy(*columns).agg(F.count("*").alias("_c"))
    return per_row.groupBy(group).agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count("*").alias("n_distinct_rows"),
        F.count(F.when(F.col("_c") > 1, 1)).alias("n_repeated"),
    ).select(group, "n_rows", "n_distinct_rows",
             (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra_copies"), "n_repeated")


def conflicting_cells(raw: DataFrame, keys=CELL_KEYS) -> DataFrame:
    """Cells reported with more than one distinct OBS_VALUE text (null counts as a text)."""
    keys = list(keys)
    per_text = raw.groupBy(*keys, "OBS_VALUE").agg(F.count("*").alias("_c"))
    parsed = parse_value("OBS_VALUE")
    cells = per_text.groupBy(*keys).agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min(parsed).alias("min_value"),
        F.max(parsed).alias("max_value"),
    )
    return cells.where(F.col("n_values") > 1)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows unfit for analysis, with the reason.

    'bad_period' when TIME_PERIOD is null or not four ASCII digits; otherwise
    'bad_value' when OBS_VALUE is junk (neither missing nor a number).
    """
    period = F.col("TIME_PERIOD")
    reason = (F.when(period.isNull() | ~period.rlike(FOUR_DIGIT_YEAR_PATTERN), F.lit("bad_period"))
              .when(value_outcome("OBS_VALUE") == JUNK, F.lit("bad_value")))
    return raw.select("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE",
                      reason.alias("reason")).where(F.col("reason").isNotNull())


def union_datasets(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` of per-dataset tables by column name; duplicates are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed to one (null equal to null)."""
    return _dealt(raw, raw.columns).dropDuplicates()

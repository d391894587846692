"""Whether the two landed copies of the source, flat rows and API pages, agree. They come from separate fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import parse_value
from ..operators import envelopes
from ..operators.headlines import TOTALS
from ..runtime import cut_lineage, join_null_safe
from ..sources.landed import api_pages, raw_observations
from .changes import snapshot_states
from .common import PARSED_VALUE_SQL, lake_for
from .ingest import ENVELOPE_FLATTEN_SQL

CELL = ("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD")


def values_by_copy(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per cell and distinct value, null for none, with the copies that have it.

    Values are numbers, so their spelling does not count. Missing ones and junk are null.
    """
    value = parse_value("OBS_VALUE", fill=None) + F.lit(0.0)  # turns -0.0 into 0.0
    both = (rows.select(*CELL, value.alias("value"), F.lit(True).alias("in_rows"))
            .unionByName(pages.select(*CELL, value.alias("value"), F.lit(False).alias("in_rows"))))
    return both.groupBy(*CELL, "value").agg(F.max("in_rows").alias("in_rows"), F.max(~F.col("in_rows")).alias("in_pages"))


def compare_cells(values: DataFrame) -> DataFrame:
    """Per cell ``equal``, ``differ``, ``rows_only`` or ``pages_only``, from the result of :func:`values_by_copy`."""
    single = F.col("value").isNotNull() & (F.col("in_rows") != F.col("in_pages"))
    cells = values.groupBy(*CELL).agg(F.max("in_rows").alias("r"), F.max("in_pages").alias("p"), F.max(single).alias("single"))
    outcome = F.when(~F.col("p"), "rows_only").when(~F.col("r"), "pages_only").when(F.col("single"), "differ").otherwise("equal")
    return cells.select(*CELL, outcome.alias("outcome"))


def copy_reconciliation_job(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cells per indicator that agree, differ or are missing in one copy, over the figures for the whole population.

    The differing cells are written to the refined zone, one row per value with
    the copies that have it.
    """
    rows = raw_observations(spark, source_dir, [*CELL, "OBS_VALUE", *TOTALS])
    for column, total in TOTALS.items():
        rows = rows.where(F.col(column) == total)
    pages = api_pages(spark, source_dir)
    newest = snapshot_states(envelopes.fetch_statuses(pages)).where("in_new").select("fetch_id")
    elements = envelopes.flatten(pages.select("fetch_id", "body").join(newest, "fetch_id"), (*CELL, "OBS_VALUE", "SEX"), carry=())

    values = cut_lineage(values_by_copy(rows, elements.where("SEX is null or SEX = '_T'")))
    cells = compare_cells(values)
    differing = join_null_safe(values, cells.where("outcome = 'differ'"), list(CELL)).drop("outcome")
    differing.where("value is not null").write.mode("overwrite").parquet(lake_for(spark, lake_root).refined("copy_differences"))
    return cells.groupBy("DATABASE_ID", "INDICATOR").agg(
        *(F.count_if(F.col("outcome") == x).alias(f"n_{x}") for x in ("equal", "differ", "rows_only", "pages_only")))


_VALUE_SQL = f"CASE WHEN NOT regexp_matches(OBS_VALUE, '^\\s*$') THEN {PARSED_VALUE_SQL} + 0.0 END"
COPY_RECONCILIATION_SQL = f"""
WITH flat AS ({ENVELOPE_FLATTEN_SQL}),
newest AS (
  SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM (SELECT DISTINCT f.fetch_id, f.url, p.fetched_at FROM flat f JOIN api_pages p ON f.fetch_id = p.fetch_id) GROUP BY url),
copies AS (
  SELECT {", ".join(CELL)}, {_VALUE_SQL} AS v, true AS r FROM raw_observations
  WHERE {" AND ".join(f"{c} = '{total}'" for c, total in TOTALS.items())}
  UNION ALL
  SELECT {", ".join(CELL)}, {_VALUE_SQL}, false FROM flat
  WHERE fetch_id IN (SELECT fetch_id FROM newest) AND (SEX IS NULL OR SEX = '_T')),
cells AS (
  SELECT DATABASE_ID, INDICATOR, bool_or(r) AS in_rows, bool_or(NOT r) AS in_pages,
         coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE r AND v IS NOT NULL), []) AS a,
         coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE NOT r AND v IS NOT NULL), []) AS b
  FROM copies GROUP BY {", ".join(CELL)})
SELECT DATABASE_ID, INDICATOR, count(*) FILTER (WHERE in_rows AND in_pages AND a = b) AS n_equal,
       count(*) FILTER (WHERE in_rows AND in_pages AND a <> b) AS n_differ,
       count(*) FILTER (WHERE NOT in_pages) AS n_rows_only, count(*) FILTER (WHERE NOT in_rows) AS n_pages_only
FROM cells GROUP BY ALL
"""

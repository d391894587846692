"""What the source changed: observations that differ between two states of the fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.envelopes import OK
from ..functions.values import parse_value
from ..operators import envelopes
from ..sources.landed import api_pages
from .common import PARSED_VALUE_SQL
from .ingest import ENVELOPE_FLATTEN_SQL

CELL = ("DATABASE_ID", "INDICATOR", "REF_AREA", "SEX", "TIME_PERIOD")
SINCE = "2026-03-16 00:00:00"


def snapshot_states(fetches: DataFrame, since: str = SINCE) -> DataFrame:
    """``fetch_id`` of the pages that make up the state before ``since`` or the state now, with a flag for each.

    A state holds the newest usable fetch of every url.
    """
    usable = fetches.where((F.col("http_status") == 200) & (F.col("envelope_status") == OK))
    turn = F.struct("fetched_at", "fetch_id")
    before = F.col("fetched_at") < F.lit(since).cast("timestamp_ntz")
    newest = usable.groupBy("url").agg(F.max(turn)["fetch_id"].alias("new"), F.max(F.when(before, turn))["fetch_id"].alias("old"))
    each = newest.select("new", "old", F.explode(F.array_distinct(F.array("new", "old"))).alias("fetch_id"))
    return each.where("fetch_id is not null").select(
        "fetch_id", F.col("fetch_id").eqNullSafe(F.col("old")).alias("in_old"), (F.col("fetch_id") == F.col("new")).alias("in_new"))


def changed_cells(rows: DataFrame) -> DataFrame:
    """Cells that only one state has, or whose distinct values differ, from rows with ``in_old`` and ``in_new``.

    Only distinct values are gathered, so repeated elements add nothing to a list.
    """
    value = parse_value("OBS_VALUE") + F.lit(0.0)  # turns -0.0 into 0.0

    def values(state: str):
        return F.when(F.max(state), F.sort_array(F.collect_set(F.when(F.col(state), value))))

    cells = rows.groupBy(*CELL).agg(values("in_old").alias("old_values"), values("in_new").alias("new_values"))
    change = F.when(F.col("old_values").isNull(), "added").when(F.col("new_values").isNull(), "removed").otherwise("revised")
    return cells.where(~F.col("old_values").eqNullSafe(F.col("new_values"))).select(
        *CELL, change.alias("change"), "old_values", "new_values")


def observation_changes_job(spark: SparkSession, source_dir: str, since: str = SINCE) -> DataFrame:
    """Observations that the source added, removed or revised since a date."""
    pages = api_pages(spark, source_dir)
    states = snapshot_states(envelopes.fetch_statuses(pages), since)
    wanted = pages.select("fetch_id", "body").join(states, "fetch_id")
    return changed_cells(envelopes.flatten(wanted, (*CELL, "OBS_VALUE"), carry=("in_old", "in_new")))


OBSERVATION_CHANGES_SQL = f"""
WITH rows AS ({ENVELOPE_FLATTEN_SQL}),
fetches AS (SELECT DISTINCT r.fetch_id, r.url, p.fetched_at FROM rows r JOIN api_pages p ON r.fetch_id = p.fetch_id),
new_state AS (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM fetches GROUP BY url),
old_state AS (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM fetches
              WHERE fetched_at < TIMESTAMP '{SINCE}' GROUP BY url),
typed AS (SELECT *, {PARSED_VALUE_SQL} + 0.0 AS v, fetch_id IN (SELECT fetch_id FROM old_state) AS in_old,
                 fetch_id IN (SELECT fetch_id FROM new_state) AS in_new FROM rows),
cells AS (
  SELECT {", ".join(CELL)},
         CASE WHEN bool_or(in_old) THEN coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE in_old AND v IS NOT NULL), []) END AS old_values,
         CASE WHEN bool_or(in_new) THEN coalesce(list(DISTINCT v ORDER BY v) FILTER (WHERE in_new AND v IS NOT NULL), []) END AS new_values
  FROM typed GROUP BY ALL
)
SELECT {", ".join(CELL)},
       CASE WHEN old_values IS NULL THEN 'added' WHEN new_values IS NULL THEN 'removed' ELSE 'revised' END AS change, old_values, new_values
FROM cells WHERE old_values IS DISTINCT FROM new_values
"""

"""Statistics of every indicator by area and decade, kept current as rows arrive.

Each batch of rows is summarised once and its summaries are stored under the
batch's number, so a batch that runs again after a failure replaces its own.
Now and then a batch also merges all that is stored so far. Readers take the
newest merged summaries and those of later batches, so what they read is
bounded by the number of groups, however long the stream has been running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import typed_observations
from ..lake import RAW_OBSERVATION_SCHEMA
from ..operators.summaries import merge, statistics, summarise
from ..plans.common import PARSED_PERIOD_SQL, PARSED_VALUE_SQL
from ..runtime import scratch_path
from .common import finished_batches, start, stream_landed, write_batch

LEVELS = {"area_decade": ["INDICATOR", "REF_AREA", "decade"], "area": ["INDICATOR", "REF_AREA"], "decade": ["INDICATOR", "decade"], "all": ["INDICATOR"]}
FINEST = "area_decade"
STORED = ("INDICATOR string, REF_AREA string, decade int, n_rows bigint, n_values bigint, total double, least double, greatest double, "
          "sketch binary")
MERGE_EVERY = 50


def stored_summaries(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Summaries that together hold every row once, of all batches or those before a number."""
    def numbers(kind: str) -> list[int]:
        return [n for n in finished_batches(spark, f"{store}/{kind}") if before is None or n < before]

    newest = max(numbers("merged"), default=-1)
    paths = [f"{store}/single/batch_id={n}" for n in numbers("single") if n > newest]
    if newest >= 0:
        paths.append(f"{store}/merged/batch_id={newest}")
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def store_batch(store: str, merge_every: int = MERGE_EVERY):
    """A ``foreachBatch`` function that stores the summaries of raw observations."""
    def run(raw: DataFrame, batch_id: int) -> None:
        period = F.col("TIME_PERIOD")
        rows = typed_observations(raw, keep=("INDICATOR",)).withColumn("decade", F.try_subtract(period, F.pmod(period, F.lit(10))))
        write_batch(summarise(rows, LEVELS[FINEST]), f"{store}/single", batch_id)
        if batch_id % merge_every == merge_every - 1:
            so_far = stored_summaries(raw.sparkSession, store, before=batch_id + 1)
            write_batch(merge(so_far, {FINEST: LEVELS[FINEST]}).drop("level"), f"{store}/merged", batch_id)

    return run


def run_drilldown(spark: SparkSession, source_dir: str, store: str, checkpoint: str, trigger: str | None = None,
                  files_per_batch: int | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    raw = stream_landed(spark, source_dir, "raw_observations", RAW_OBSERVATION_SCHEMA, files_per_batch)
    return start(raw, store_batch(store, merge_every), checkpoint, trigger)


def drilldown(spark: SparkSession, store: str) -> DataFrame:
    """Current statistics at all levels."""
    return statistics(merge(stored_summaries(spark, store), LEVELS)).select(
        "INDICATOR", "level", "REF_AREA", "decade", "count_obs", "avg_val", "median_val", "min_val", "max_val")


def stats_drilldown_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Take in the rows that landed since the last run under ``root``, and return the statistics of all."""
    root = root or scratch_path(spark, "drilldown")
    run_drilldown(spark, source_dir, f"{root}/summaries", f"{root}/checkpoint").awaitTermination()
    return drilldown(spark, f"{root}/summaries")


STATS_DRILLDOWN_SQL = f"""
SELECT INDICATOR, CASE grouping(REF_AREA, decade) WHEN 0 THEN 'area_decade' WHEN 1 THEN 'area' WHEN 2 THEN 'decade' ELSE 'all' END AS level,
       REF_AREA, decade, count(*) AS count_obs, avg(v) AS avg_val, quantile_disc(v, 0.5) AS median_val, min(v) AS min_val, max(v) AS max_val
FROM (SELECT INDICATOR, REF_AREA, CAST(floor({PARSED_PERIOD_SQL} / 10.0) * 10 AS INTEGER) AS decade, {PARSED_VALUE_SQL} AS v FROM raw_observations)
GROUP BY GROUPING SETS ((INDICATOR, REF_AREA, decade), (INDICATOR, REF_AREA), (INDICATOR, decade), (INDICATOR))
"""

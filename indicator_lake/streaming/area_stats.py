"""Per-area, per-dataset statistics kept current while raw observations arrive.

A streaming aggregation over typed rows; the state store holds one row of
partial aggregates per (area, dataset), so state is bounded by the number of
groups, not rows. Updated groups are written per micro-batch to a changelog
whose latest row per group is the current statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.values import typed_observations
from ..lake import RAW_OBSERVATION_SCHEMA
from ..runtime import scratch_path
from .common import changelog_sink, read_latest, start, stream_landed

KEYS = ["REF_AREA", "DATABASE_ID"]
SCHEMA = T.StructType([
    T.StructField("REF_AREA", T.StringType()), T.StructField("DATABASE_ID", T.StringType()),
    T.StructField("count_obs", T.LongType()), T.StructField("n_values", T.LongType()),
    T.StructField("avg_val", T.DoubleType()), T.StructField("min_val", T.DoubleType()),
    T.StructField("max_val", T.DoubleType()),
])


def area_stats_stream(raw: DataFrame) -> DataFrame:
    t = typed_observations(raw)
    return t.groupBy(*KEYS).agg(
        F.count("*").alias("count_obs"), F.count("OBS_VALUE").alias("n_values"), F.avg("OBS_VALUE").alias("avg_val"),
        F.min("OBS_VALUE").alias("min_val"), F.max("OBS_VALUE").alias("max_val"))


def run_area_stats(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                   trigger: str | None = None) -> StreamingQuery:
    raw = stream_landed(spark, source_dir, "raw_observations", RAW_OBSERVATION_SCHEMA)
    return start(area_stats_stream(raw), changelog_sink(target), checkpoint, trigger, output_mode="update")


def area_stats_table(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, KEYS, SCHEMA)


def streaming_area_stats(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the statistics stream once over all landed rows and return the current statistics."""
    root = root or scratch_path(spark, "stream-area-stats")
    run_area_stats(spark, source_dir, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return area_stats_table(spark, f"{root}/out")

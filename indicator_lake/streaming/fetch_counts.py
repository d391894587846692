"""Fetch and error counts per dataset in 30-minute windows of fetch time.

Pages land late and sometimes twice. A fetch is deduplicated on (fetch_id,
fetched_at) under a 7-day watermark on fetch time, and counted into its
window; state for windows and fetch ids older than the watermark is dropped,
so it stays bounded. Updated windows are written per micro-batch to a
changelog whose latest row per window is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timestamps import event_instant, instant_to_ntz
from ..runtime import scratch_path
from .common import changelog_sink, read_latest, start, stream_landed

PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("dataset", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
KEYS = ["dataset", "window_start"]
SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_fetches", T.LongType()), T.StructField("n_errors", T.LongType()),
])


def fetch_counts_stream(pages: DataFrame, window: str = "30 minutes", lateness: str = "7 days") -> DataFrame:
    ev = pages.select("fetch_id", "dataset", "http_status", event_instant("fetched_at").alias("_t"))
    once = ev.withWatermark("_t", lateness).dropDuplicates(["fetch_id", "_t"])
    agg = once.groupBy("dataset", F.window("_t", window).alias("_w")).agg(
        F.count("*").alias("n_fetches"),
        F.count(F.when(F.coalesce(F.col("http_status"), F.lit(-1)) != 200, 1)).alias("n_errors"))
    return agg.select("dataset", instant_to_ntz(F.col("_w.start")).alias("window_start"), "n_fetches", "n_errors")


def run_fetch_counts(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                     trigger: str | None = None) -> StreamingQuery:
    pages = stream_landed(spark, source_dir, "api_pages", PAGES_SCHEMA)
    return start(fetch_counts_stream(pages), changelog_sink(target), checkpoint, trigger, output_mode="update")


def fetch_counts_table(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, KEYS, SCHEMA)


def streaming_fetch_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the fetch-count stream once over all landed pages and return the current windows."""
    root = root or scratch_path(spark, "stream-fetch-counts")
    run_fetch_counts(spark, source_dir, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return fetch_counts_table(spark, f"{root}/out")

"""Flatten each newly landed API page into raw observation rows, exactly once per fetch.

Every micro-batch reduces its pages to one row per fetch_id and drops fetch
ids already recorded in the fetch log (an anti-join, so the log may grow
without limit and still never reach one machine). Valid pages are flattened
and appended to the raw zone; rejected ones are recorded with their envelope
status; finally the batch's fetch ids join the log. All three writes are
keyed by batch id, so a batch replayed after a failure rewrites its own
output and ignores its own earlier log entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.envelopes import OK
from ..operators import envelopes
from ..runtime import scratch_path
from .common import read_batches, start, stream_landed, write_batch
from .fetch_counts import PAGES_SCHEMA

FIELDS = ("DATABASE_ID", "INDICATOR", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "SEX",
          "COMMENT_OBS", "DATA_SOURCE")
LOG_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType())])


def landing_batch(target: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = read_batches(spark, f"{target}/fetch_log", LOG_SCHEMA).where(F.col("batch_id") != batch_id)
        pages = envelopes.distinct_fetches(batch).join(log.select("fetch_id"), "fetch_id", "left_anti")
        v = envelopes.validate(pages).persist()
        ok = (F.col("http_status") == 200) & (F.col("envelope_status") == OK)
        write_batch(envelopes.flatten(v.where(ok), FIELDS), f"{target}/observations", batch_id)
        write_batch(v.where(~F.coalesce(ok, F.lit(False))).select("fetch_id", "dataset", "url", "http_status",
                                                                  "envelope_status"),
                    f"{target}/rejected", batch_id)
        write_batch(v.select("fetch_id"), f"{target}/fetch_log", batch_id)
        v.unpersist()

    return run


def run_landing(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    pages = stream_landed(spark, source_dir, "api_pages", PAGES_SCHEMA)
    return start(pages, landing_batch(target), checkpoint, trigger)


OBSERVATION_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("element_index", T.IntegerType()), *[T.StructField(f, T.StringType()) for f in FIELDS]])


def landed_observations(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/observations", OBSERVATION_SCHEMA).drop("batch_id")


def streaming_observation_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the landing stream once over all landed pages and return the raw rows it appended."""
    root = root or scratch_path(spark, "stream-landing")
    run_landing(spark, source_dir, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return landed_observations(spark, f"{root}/out")

"""Streaming refresh of the raw zone: the newest usable page per request url.

A snapshot is a fetch with HTTP 200 and a valid envelope. Of each url the
snapshot with the greatest (fetched_at, fetch_id) counts, so an older page that
lands late never replaces a newer one, failed fetches change nothing, and
neither does a batch that runs again.

A micro-batch writes only its own snapshots, to a folder of recent ones. Now
and then a batch merges these into the store, which has one snapshot per url in
buckets by url hash, and empties the folder. Only buckets with new snapshots
are rewritten, and replaced snapshots are gone from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.envelopes import OK
from ..operators import envelopes
from ..runtime import cut_lineage, join_null_safe, scratch_path
from .common import path_exists, start, stream_landed, write_batch
from .fetch_counts import PAGES_SCHEMA

STATE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("n_elements", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
COLUMNS = ["dataset", "url", "fetch_id", "fetched_at", "n_elements", "body"]


def _bucket(buckets: int):
    return F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(buckets)).cast("int")


def newest(df: DataFrame) -> DataFrame:
    """Per url, the row with the greatest (fetched_at, fetch_id)."""
    agg = df.groupBy("url").agg(F.max_by(F.struct(*[c for c in df.columns if c != "url"]),
                                         F.struct("fetched_at", "fetch_id")).alias("_s"))
    return agg.select("url", "_s.*")


def _recent(state_path: str) -> str:
    return f"{state_path.rstrip('/')}-recent"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(path)


def merge_recent(spark: SparkSession, state_path: str) -> None:
    """Bring the recent snapshots into the store.

    If this breaks off, snapshots are in both places at worst, which readers
    don't notice.
    """
    new = cut_lineage(newest(_stored(spark, _recent(state_path)).select(*COLUMNS, "bucket")))
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if touched:
        old = _stored(spark, state_path).where(F.col("bucket").isin(touched))
        # The store is read and rewritten in one job; materialise the merge first.
        merged = cut_lineage(newest(old.select(*new.columns).unionByName(new)).select(*COLUMNS, "bucket"))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
         .parquet(state_path))
        new.limit(0).write.mode("overwrite").parquet(_recent(state_path))


def refresh_batch(state_path: str, buckets: int, merge_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        v = envelopes.validate(envelopes.distinct_fetches(batch))
        snaps = v.where((F.col("http_status") == 200) & (F.col("envelope_status") == OK))
        write_batch(newest(snaps.select(*COLUMNS)).withColumn("bucket", _bucket(buckets)), _recent(state_path), batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge_recent(batch.sparkSession, state_path)

    return run


def run_refresh(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                trigger: str | None = None, buckets: int = 64, merge_every: int = 48) -> StreamingQuery:
    """Start the refresh. With a trigger of 30 minutes, recent snapshots are merged once a day by default."""
    pages = stream_landed(spark, source_dir, "api_pages", PAGES_SCHEMA)
    return start(pages, refresh_batch(state_path, buckets, merge_every), checkpoint, trigger)


def snapshots(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest snapshot of every url. Bodies in the store are not shuffled if there are few recent snapshots."""
    old = _stored(spark, state_path).select(*COLUMNS)
    new = newest(_stored(spark, _recent(state_path)).select(*COLUMNS)).select(*COLUMNS)
    turn = F.struct("fetched_at", "fetch_id")
    kept = join_null_safe(old.withColumn("own", turn), new.select("url", turn.alias("other")), ["url"], "left")
    added = join_null_safe(new.withColumn("own", turn), old.select("url", turn.alias("other")), ["url"], "left")
    return (kept.where("other is null or own > other").select(*COLUMNS)
            .unionByName(added.where("other is null or own >= other").select(*COLUMNS)))


def snapshot_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the refresh once over all landed pages and return the stored snapshots."""
    root = root or scratch_path(spark, "stream-refresh")
    run_refresh(spark, source_dir, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return snapshots(spark, f"{root}/state")

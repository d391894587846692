"""Stream sources, triggers and batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def stream_landed(spark: SparkSession, source_dir: str, table: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream, files in arrival order.

    The table is either a folder ``<table>.parquet/`` that new part files
    arrive in, or a single file of that name in ``source_dir``.
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    r = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def start(stream: DataFrame, batch_fn, checkpoint: str, trigger: str | None = None,
          output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``batch_fn(df, batch_id)``.

    ``trigger`` None runs once over all available input; otherwise it is a
    processing-time interval such as ``"30 minutes"``.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a previous attempt of that batch."""
    # The mark that ``finished_batches`` looks for, whatever the session's setting.
    marked = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches that were written to the end under ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    done = fs.globStatus(hadoop.Path(f"{path}/batch_id=*/_SUCCESS")) or []
    return sorted(int(f.getPath().getParent().getName().partition("=")[2]) for f in done)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` (with their batch_id), or an empty table."""
    if not path_exists(spark, path):
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
        return spark.createDataFrame([], full)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def changelog_sink(path: str):
    """A ``foreachBatch`` function writing each batch's updated rows under its batch id."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return sink


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current rows of a changelog: per key, the row of the greatest batch id (null keys compared as values)."""
    from pyspark.sql import functions as F

    log = read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])

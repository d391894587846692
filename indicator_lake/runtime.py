"""Session-level helpers shared by jobs: scratch folders and guarded joins.

Operators never change the caller's session configuration for good, but for the
size of the batches sent to Python when that was left at Spark's default (see
:func:`small_batches`). ``spark.checkpoint.dir`` is read here, the shared folder
a cluster names for checkpoints and intermediate tables.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Aggregated side tables (one row per dataset, area or indicator) are broadcast
# only when their counted rows times their schema's row width stay below this.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. When it is unset and the
    session runs in local mode, a private folder is created and registered, so
    that single-machine runs work; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder (HDFS, object store) for it"
        )
    # Local mode only: a private folder, registered on the context so later
    # calls (and RDD checkpoints) find it.
    root = tempfile.mkdtemp(prefix="indicator-lake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before overwriting a table that the plan also reads, and to keep
    lineage short in iterative work; recovery after executor loss then reads
    the checkpoint instead of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row: fixed sizes for numbers and dates, 20 for text (as Spark
    assumes), 100 for nested values."""
    fixed = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
             T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
             T.StringType: 20, T.BinaryType: 20}
    return max(1, sum(next((v for k, v in fixed.items() if isinstance(f.dataType, k)), 100)
                      for f in schema.fields))


def join_aggregate(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | str,
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large table to an aggregated side table on ``on``, null equal to null.

    The side table is persisted and counted; it is broadcast only when the
    count times its row width (Spark's default size of each column type)
    is at most ``max_broadcast_bytes``. Otherwise the join stays a shuffle
    join, whose skewed partitions adaptive execution splits. The key columns
    of the result are those of ``big``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    small = small.persist()
    n = small.count()
    width = row_width(small.schema)
    renamed = small.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in small.columns])
    side = F.broadcast(renamed) if n * width <= max_broadcast_bytes else renamed
    cond = [big[k].eqNullSafe(side[f"_r_{k}"]) for k in keys]
    return big.join(side, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` with null equal to null, keeping ``left``'s key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


# Most bytes of texts sent to Python at a time, unless the session has a size of its own. A task holds
# several such batches, on both sides, and Spark's own limit of 64 MiB takes much of a small executor.
BATCH_BYTES = 8 << 20
BATCH_SETTING, BATCH_DEFAULT = "spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20)


def small_batches(spark: SparkSession) -> None:
    """Send long texts to Python in batches of ``BATCH_BYTES``, unless the session has a size of its own."""
    if spark.conf.get(BATCH_SETTING, BATCH_DEFAULT).rstrip("b") == BATCH_DEFAULT:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files at their end; the session's own setting comes back after."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


_SHIPPED = "_indicator_lake_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Operators that run Python on executors (``mapInPandas``) pickle references
    to this package's functions. When the package is not installed on the
    executors, it is zipped once per SparkContext and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="indicator-lake-pkg-"), "indicator_lake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED, True)

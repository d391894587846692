"""Reading the corpus tables, intermediate tables, and a fixed-size filter of keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.runtime import DEFAULT_BROADCAST_BYTES, row_width, scratch_path, ship_package, shuffles_deleted, small_batches

# Bits of one row of a key filter, as Spark's bitmap functions build them.
BLOCK_BITS = 32768

# A filter never has more blocks than this, so it is at most 32 MiB when broadcast.
MAX_BLOCKS = 8192


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder. Python operators can run on it: the package is shipped, and batches are small."""
    ship_package(spark)
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    instead of computing the rows again. The shuffle files of the write are
    deleted with its end: nothing reads them again, and a job of many steps
    would otherwise keep those of all steps on the executors' disks.
    """
    path = scratch_path(df.sparkSession, name)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored, and marked for broadcast only if its counted rows are small enough."""
    side = stored(df, name)
    return F.broadcast(side) if side.count() * row_width(side.schema) <= DEFAULT_BROADCAST_BYTES else side


def blocks_for(keys: int, bits_per_key: int = 16) -> int:
    """Number of filter blocks for so many keys, between 1 and ``MAX_BLOCKS``."""
    return min(MAX_BLOCKS, max(1, -(-keys * bits_per_key // BLOCK_BITS)))


def cell_of(key: Column, blocks: int) -> Column:
    """The one filter bit of a key, as a number from 0."""
    return F.pmod(F.xxhash64(key), F.lit(blocks * BLOCK_BITS))


def filter_of_cells(cells: DataFrame) -> DataFrame:
    """Bitmaps with the given cells set: one row for each block that has any.

    The table is at most ``MAX_BLOCKS`` rows of 4 KiB whatever the number of cells.
    """
    cell = F.col("cell")
    return (cells.groupBy(F.floor(cell / BLOCK_BITS).cast("long").alias("_block"))
            .agg(F.bitmap_construct_agg((cell % BLOCK_BITS).cast("long")).alias("_bits")))


def tested(df: DataFrame, cell: Column, bitmaps: DataFrame) -> DataFrame:
    """``df`` with a column ``_maybe``: whether the filter has the row's cell.

    The bitmaps are broadcast (bounded, see ``filter_of_cells``), so no row moves.
    """
    cells = df.withColumn("_cell", cell)
    joined = cells.join(F.broadcast(bitmaps), F.floor(F.col("_cell") / BLOCK_BITS).cast("long") == F.col("_block"), "left")
    bit = (F.col("_cell") % BLOCK_BITS).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", bit / 8 + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.expr("shiftright(_byte, _bit % 8) & 1") == 1
    return (joined.withColumns({"_bit": bit, "_byte": byte}).withColumn("_maybe", F.coalesce(hit, F.lit(False)))
            .drop("_cell", "_block", "_bits", "_bit", "_byte"))


def without_keys(df: DataFrame, key: str, gone: DataFrame, keys: int) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``gone`` (one column of that name, no nulls).

    A filter of the ``keys`` values lets nearly all other rows pass where they
    are; only rows that may be among them are shuffled and matched exactly.
    Rows with a null key stay. All columns are kept, whatever their names.
    """
    blocks = blocks_for(keys)
    bitmaps = filter_of_cells(gone.select(cell_of(F.col(key), blocks).alias("cell")).distinct())
    rows = tested(df.select(F.struct("*").alias("_row"), F.col(key).alias("_key")), cell_of(F.col("_key"), blocks), bitmaps)
    out = gone.select(F.col(key).alias("_gone"))
    matched = rows.where("_maybe").join(out, F.col("_key") == F.col("_gone"), "left_anti")
    return rows.where("not _maybe").select("_row.*").unionByName(matched.select("_row.*"))


def summed_counts(df: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int, parts: int = 16) -> np.ndarray:
    """Sum of one array of ``size`` counts for each task; ``count`` adds a batch to its task's array.

    ``size`` is a multiple of ``parts``. The arrays are added up part by part
    on the executors, so the driver gets ``size`` numbers however many tasks there are.
    """
    schema = "part int, counts binary"

    def sent(arrays: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for part, counts in arrays:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["part", "counts"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, total)
        yield from sent(enumerate(total.reshape(parts, -1)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from sent(sums.items())

    out = np.zeros((parts, size // parts), np.int64)
    for row in df.mapInArrow(each, schema).repartition(parts, "part").mapInArrow(add, schema).toLocalIterator():
        out[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return out.ravel()


def meetings(queries: DataFrame, members: DataFrame, content: DataFrame, most_members: int, most_queries: int) -> DataFrame:
    """Bring the queries of each group together with its members, in parts of bounded size.

    ``queries`` and ``members`` have ``group`` and ``id``; ``content`` has ``id``
    and what to carry along. A large group is cut into blocks of about
    ``most_members`` members. Its queries go to every block, spread over copies
    of it with about ``most_queries`` queries each, so no task depends on the
    size of a group. Rows come sorted by ``group``, ``block`` and ``copy``, and
    in each such place the members (``role`` 0) before the queries (1).
    """
    sizes = stored(members.groupBy("group").agg(F.ceil(F.count("*") / most_members).alias("blocks")).join(
        queries.groupBy("group").agg(F.ceil(F.count("*") / most_queries).alias("copies")), "group"), "group-sizes")

    def own(number: str) -> Column:
        return F.array(F.pmod(F.xxhash64("id"), F.col(number)))

    def every(number: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(number) - 1)

    def dealt(rows: DataFrame, role: int, blocks: Column, copies: Column) -> DataFrame:
        return (rows.join(sizes, "group").withColumn("block", F.explode(blocks)).withColumn("copy", F.explode(copies))
                .withColumn("role", F.lit(role)).drop("blocks", "copies").join(content, "id"))

    place = ["group", "block", "copy"]
    rows = dealt(members, 0, own("blocks"), every("copies")).unionByName(dealt(queries, 1, every("blocks"), own("copies")))
    return rows.repartition(*place).sortWithinPartitions(*place, "role", "id")

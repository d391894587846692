"""Exact duplicate texts: find them with a filter, compare only possible ones.

Two passes over one small fingerprint per row. The first counts how many
fingerprints fall on each cell of a Bloom filter and keeps the cells that were
hit more than once. In the second, a row whose cell was hit once has no copy
and passes straight through; only the others are shuffled and grouped by the
SHA-256 of their text. A full filter sends more rows to the exact comparison
and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_lake.llm.tables import blocks_for, cell_of, filter_of_cells, read_table, stored, tested


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its text's SHA-256, how many rows share the text, and which one stays.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of equal texts the row with the largest key stays. A null text counts as an
    empty one. Rows that repeat a key are rows of their own and share its
    ``kept``; a null key stays only where its group has no other. Other columns
    are not read, so their names do not matter. An empty table gives no rows.
    """
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    prints = stored(docs.select(F.col(key).alias("_id"), F.unhex(digest).alias("_sha")), "text-prints")
    blocks = blocks_for(prints.count())
    cell = cell_of(F.col("_sha"), blocks)
    repeated = prints.groupBy(cell.alias("cell")).count().where("count > 1")
    rows = tested(prints, cell, filter_of_cells(repeated))

    alone = rows.where("not _maybe").select(
        "_id", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_n"), "_sha")
    maybe = rows.where("_maybe").select("_id", "_sha")
    # Counting before the shuffle leaves one row a task for each text, however many copies it has.
    groups = maybe.groupBy(F.col("_sha").alias("_group")).agg(F.max("_id").alias("_keep"), F.count("*").alias("_n"))
    shared = maybe.join(groups, F.col("_sha") == F.col("_group")).select("_id", "_keep", "_n", "_sha")
    return alone.unionByName(shared).select(
        F.col("_id").alias(key), F.col("_keep").alias("keep_id"), F.col("_n").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.lower(F.hex("_sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that with the largest key, all columns kept.

    Rows are judged by their texts, so keys may repeat. Only rows whose text
    may have copies are shuffled, and one a task for each text.
    """
    repeated = stored(copy_groups(docs, key, text).where("group_size > 1").select("text_sha256").distinct(), "copies")
    blocks = blocks_for(repeated.count())
    bitmaps = filter_of_cells(repeated.select(cell_of(F.col("text_sha256"), blocks).alias("cell")).distinct())
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    rows = tested(docs.select(F.struct("*").alias("_row"), F.struct(key).alias("_key"), digest.alias("_sha")), cell_of(F.col("_sha"), blocks), bitmaps)
    one = rows.where("_maybe").groupBy("_sha").agg(F.max_by("_row", "_key").alias("_row"))
    return rows.where("not _maybe").select("_row.*").unionByName(one.select("_row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which one of each group stays."""
    return copy_groups(read_table(spark, folder, "documents"))

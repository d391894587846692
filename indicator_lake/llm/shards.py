"""Even shards through fixed virtual slots.

A record's key decides its slot, for good. A small versioned map says which
shard holds each slot. It is drawn up from the bytes of each slot and edited
when shards are added or grow uneven, so that only the records of the slots
that change hands have to move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import read_table

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, bytes long, shard int"


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a key, from 0; a null key has one too."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, key: str, size: Column, slots: int = SLOTS) -> dict[int, int]:
    """Bytes in each slot: at most ``slots`` numbers, whatever the number of records."""
    rows = records.groupBy(slot_of(F.col(key), slots).alias("slot")).agg(F.sum(size).alias("bytes")).collect()
    return {slot: 0 for slot in range(slots)} | {r["slot"]: r["bytes"] for r in rows}


def plan_map(bytes_of: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each slot: the largest slot left goes to the emptiest shard."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(bytes_of, key=lambda s: (-bytes_of[s], s)):
        filled, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (filled + bytes_of[slot], shard))
    return placed


def edit_map(placed: dict[int, int], bytes_of: dict[int, int], shards: int) -> dict[int, int]:
    """A map for ``shards`` shards that moves few slots of ``placed``.

    Slots of shards that no longer exist, and slots by which a shard exceeds
    the mean, go to the emptiest shards; all others stay where they are.
    """
    mean = sum(bytes_of.values()) / shards
    load, loose, edited = [0] * shards, [], {}
    for slot in sorted(bytes_of, key=lambda s: (-bytes_of[s], s)):
        shard = placed.get(slot, shards)
        if shard < shards and load[shard] + bytes_of[slot] <= mean:
            edited[slot] = shard
            load[shard] += bytes_of[slot]
        else:
            loose.append(slot)
    for slot in loose:
        shard = min(range(shards), key=lambda s: (load[s], s))
        edited[slot] = shard
        load[shard] += bytes_of[slot]
    return edited


def map_table(spark: SparkSession, placed: dict[int, int], bytes_of: dict[int, int], version: int = 1) -> DataFrame:
    """The slot map as a table to store beside the shards; a later version replaces an earlier one."""
    return spark.createDataFrame([(version, s, bytes_of[s], placed[s]) for s in sorted(placed)], MAP_SCHEMA)


def place(records: DataFrame, key: str, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``records`` with ``shard``, ``virtual_slot`` and ``position``, which counts from 0 in each shard without gaps.

    Only the newest version in ``slot_map`` counts. Every row gets a place,
    also rows that repeat a key or have none. Of columns that clash with the
    three new names, the new ones stay.
    """
    newest = slot_map.agg(F.max("version")).first()[0]
    slots_now = F.broadcast(slot_map.where(F.col("version") == newest).select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard")))
    placed = records.withColumn("virtual_slot", slot_of(F.col(key), slots)).join(slots_now, F.col("virtual_slot") == F.col("_slot"))
    counts = placed.groupBy("_shard", "_slot").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_shard").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_slot").alias("_at"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_slot").orderBy(key))
    return (placed.withColumn("_n", inside).join(F.broadcast(starts), F.col("_slot") == F.col("_at"))
            .withColumns({"shard": F.col("_shard"), "position": F.col("_start") + F.col("_n") - 1})
            .drop("_slot", "_shard", "_at", "_start", "_n"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents with nearly equal bytes, and each document's position in its shard."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    bytes_of = slot_bytes(docs, "doc_id", F.col("size"))
    placed = place(docs, "doc_id", map_table(spark, plan_map(bytes_of, 8), bytes_of))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")

"""Mixing sources to target weights, to the word.

Every document gets a hash-random key. The key's leading bits cut each source
into ranges; the words of each range are summed, and running sums over the
ranges show where the source's budget ends. Only the documents of that one
range are put in order, to find the document at the cut. A budget beyond the
source's words repeats the source: whole passes first, then the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicator_lake.llm.tables import read_table, small_side, stored

RANGE_BITS = 12
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but space and the control characters 0x09 to 0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget of each source, from a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share the words of all sources by weight. No target exceeds ``epochs``
    times its source; what is cut off is shared by the others by weight, until
    none exceeds its limit. Filling sources in the order of limit over weight
    gives the same result in one pass.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("_w", weight.cast("double")).withColumn("_limit", F.col("source_size").cast("double") * epochs)
    fill = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "_total": F.sum("source_size").over(everything).cast("double"),
        "_full": F.coalesce(F.sum("_limit").over(before), F.lit(0.0)),
        "_left": F.sum("_w").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("_level", (F.col("_total") - F.col("_full")) / F.col("_left"))
    # The first source whose limit holds its share sets the level of all that follow.
    rows = rows.withColumn("_level", F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.col("_level")))
    level = F.first("_level", ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select("source", "source_size", F.coalesce(level * F.col("_w"), F.col("_limit")).alias("target"))


def take(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source", seed: int = 17,
         weights: tuple[int, ...] = (1, 2, 3), epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` as a column ``row`` of structs, with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of the document's words in the mix, repeats
    counted. The documents of a source add up to its target, rounded down. The
    document at the cut gives only part of its words. A document without words
    gives none. Rows that repeat a key are taken one by one, in a fixed order.
    """
    keys = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("_id"), F.col(source).alias("_source"),
                       size.alias("size"), keys.alias("_key"),
                       F.shiftrightunsigned(keys, 64 - RANGE_BITS).cast("int").alias("_range"))
    ranges = stored(rows.groupBy("_source", "_range").agg(F.sum("size").alias("_words")), "mixture-ranges")
    sizes = ranges.groupBy(F.col("_source").alias("source")).agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, epochs)

    upto = Window.partitionBy("_source").orderBy("_range")
    wanted = F.floor("target").cast("long")
    sums = ranges.withColumn("_end", F.sum("_words").over(upto)).join(targets, F.col("_source").eqNullSafe(F.col("source")))
    cut = F.when(F.col("source_size") > 0, wanted % F.col("source_size")).otherwise(0)
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    places = (sums.withColumns({"_cut": cut, "_passes": whole})
              .groupBy("source", "source_size", "target", "_cut", "_passes")
              .agg(F.min(F.when(F.col("_end") > F.col("_cut"), F.col("_range"))).alias("_last"),
                   F.max(F.when(F.col("_end") <= F.col("_cut"), F.col("_end"))).alias("_before"))
              .withColumn("_before", F.coalesce("_before", F.lit(0))))

    joined = rows.join(small_side(places, "mixture-cuts"), F.col("_source").eqNullSafe(F.col("source")))
    last = F.coalesce(F.col("_last"), F.lit(1 << RANGE_BITS))
    outside = joined.where(F.col("_range") != last).withColumn(
        "taken", F.col("size") * (F.col("_passes") + (F.col("_range") < last).cast("long")))
    order = Window.partitionBy("_source").orderBy("_key", "_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    part = F.least(F.col("size"), F.greatest(F.lit(0), F.col("_cut") - start))
    inside = joined.where(F.col("_range") == last).withColumn("taken", F.col("size") * F.col("_passes") + part)
    columns = ["row", "size", "source_size", "target", "taken"]
    return outside.select(*columns).unionByName(inside.select(*columns))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken; all columns kept.

    A document that is taken in part counts as taken.
    """
    rows = take(docs, word_count(F.col("text"))).where("taken > 0")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return rows.select("row", F.explode(F.sequence(F.lit(1), times)).alias("_time")).select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return take(docs, F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken")

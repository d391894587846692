"""Summaries of observation values that can be stored and merged.

A summary holds the counts, sum and range of a group's values and a quantile
sketch of them. Merging the summaries of parts gives that of the whole, so new
rows are summarised once and earlier ones aren't read again, and statistics of
coarse groups come from those of fine ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest size a sketch can have. Medians of up to as many values are exact; beyond, in 99 of 100 groups their rank
# is off by at most a ten-thousandth of the values. A sketch takes as much room as its values, up to about 1.5 MB.
SKETCH_SIZE = 65535


def summarise(rows: DataFrame, keys: list[str], value: str = "OBS_VALUE") -> DataFrame:
    """One summary per group of ``keys``; null keys form groups of their own."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), F.count(value).alias("n_values"), F.sum(value).alias("total"), F.min(value).alias("least"),
        F.max(value).alias("greatest"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))


def merge(summaries: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Summaries merged at several levels at once, each with its own keys.

    ``level`` tells them apart. Keys that a level doesn't have are null there.
    """
    keys = list(dict.fromkeys(k for own in levels.values() for k in own))
    # A bit per key, the first key's the highest, set where the level lacks the key.
    missing = {level: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in own) for level, own in levels.items()}
    merged = summaries.groupingSets([[F.col(k) for k in own] for own in levels.values()], *keys).agg(
        F.grouping_id().alias("missing"), *(F.sum(c).alias(c) for c in ("n_rows", "n_values", "total")), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    name = F.element_at(F.create_map(*(F.lit(x) for level, bits in missing.items() for x in (bits, level))), F.col("missing").cast("int"))
    return merged.withColumn("level", name).drop("missing")


def statistics(summaries: DataFrame) -> DataFrame:
    """Summaries as statistics, null for groups without values. The median is the lower one, a value of the group."""
    measures = ("n_rows", "n_values", "total", "least", "greatest", "sketch")
    has = F.col("n_values") > 0
    return summaries.select(
        *(c for c in summaries.columns if c not in measures), F.col("n_rows").alias("count_obs"),
        F.when(has, F.col("total") / F.col("n_values")).alias("avg_val"),
        F.when(has, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median_val"),
        F.col("least").alias("min_val"), F.col("greatest").alias("max_val"))

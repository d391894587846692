"""Parallel reads of relational tables over JDBC.

A table is read in ``num_slices`` key ranges, one task each. Spark's range
partitioning puts every row in exactly one slice: the first slice also takes
keys below the lower bound and nulls, the last one keys above the upper
bound, so no row is lost or repeated whatever the bounds. The bounds come
from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None):
    """(min, max) of the key column, computed by the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).collect()[0]
    return row[0], row[1]


def read_table(spark: SparkSession, url: str, table: str, key: str | None = None, num_slices: int = 8,
               fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """All rows and columns of ``table``; split into key ranges when ``key`` is an integer column."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if key is None or num_slices <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, min(num_slices, int(hi) - int(lo) + 1)), properties=props)

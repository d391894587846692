"""Access to landed source tables.

A landing folder holds one Parquet table per source, named ``<table>.parquet``
(a file or a folder of part files). Readers select only the columns they need
so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landed_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, source_dir: str, table: str, columns=None) -> DataFrame:
    df = spark.read.parquet(landed_path(source_dir, table))
    return df.select(*columns) if columns else df


def raw_observations(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return read_landed(spark, source_dir, "raw_observations", columns)


def api_pages(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return read_landed(spark, source_dir, "api_pages", columns)


def fetch_requests(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return read_landed(spark, source_dir, "fetch_requests", columns)


def price_history(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    return read_landed(spark, source_dir, "price_history", columns)

"""Named parquet tables in a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_TABLES = ("product", "sale", "inventory")
DELIVERY_TABLES = ("impressions", "ip_blocks", "region_names", "bookings")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filters reach the parquet reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(table(spark, folder, n) for n in names)


def one_file(folder: str, name: str) -> str:
    """A glob that matches one table's file only: file streams watch a folder or a glob."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream one stored table with a file source (its schema from the footer)."""
    return spark.readStream.schema(table(spark, folder, name).schema).parquet(one_file(folder, name))

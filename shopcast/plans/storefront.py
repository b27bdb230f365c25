"""Storefront reports as jobs over a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators.storefront import response_times
from shopcast.sources.tables import table


def storefront_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each page took to answer on each day, from the stored log topic."""
    return response_times(table(spark, folder, "line_messages"))

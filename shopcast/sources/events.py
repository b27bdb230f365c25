"""Event-store responses: JSON arrays of pre-counted impression groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from shopcast.operators.impressions import grouped_counts

EVENT_SCHEMA = StructType([
    StructField("campaignname", StringType()),
    StructField("segment", StringType()),
    StructField("age", StringType()),
    StructField("gender", StringType()),
    StructField("advertiser", StringType()),
    StructField("rows", LongType()),
    StructField("ip", StringType()),
])
GROUP_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("event", EVENT_SCHEMA),
])


def read_grouped_counts(spark: SparkSession, path: str) -> DataFrame:
    """Flat, pre-counted impression groups from event-store JSON files.

    Each file holds one JSON array of ``{version, timestamp, event}`` objects
    (or objects one per line); ``rows`` stays the group's count.
    """
    groups = spark.read.schema(GROUP_SCHEMA).option("multiLine", True).json(path)
    return grouped_counts(groups)

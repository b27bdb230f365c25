"""GeoJSON region shapes.

Polygon and MultiPolygon coordinates nest to different depths, so no single
array type holds both; coordinates are kept as JSON text and embedded again
as JSON when a collection is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

FEATURE_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("properties", StructType([StructField("name", StringType()), StructField("density", DoubleType())])),
    # A JSON array read into a string field keeps its JSON text.
    StructField("geometry", StructType([StructField("type", StringType()), StructField("coordinates", StringType())])),
])

COLLECTION_SCHEMA = StructType([StructField("type", StringType()), StructField("features", ArrayType(FEATURE_SCHEMA))])


def shape_rows(features: DataFrame) -> DataFrame:
    """One row per feature: ``id, name, geometry_type, coordinates`` (JSON text)."""
    return features.select(
        "id",
        F.col("properties.name").alias("name"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Features stored one GeoJSON Feature object per line."""
    return spark.read.schema(FEATURE_SCHEMA).json(path)


def read_region_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON FeatureCollection documents (one document per file),
    as :func:`shape_rows`."""
    docs = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(path)
    return shape_rows(docs.select(F.inline("features")))

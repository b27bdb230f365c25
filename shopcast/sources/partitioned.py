"""Sales stored as a table partitioned by brand.

Each brand value gets its own folder, so a report for chosen brands reads
only their folders (partition pruning), and a refresh overwrites only the
brands present in the new input (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def write_partitioned(df: DataFrame, target: str, source_col: str = "brand_name", partition_col: str = "brand") -> None:
    """Copy ``source_col`` to ``partition_col`` and write one folder per value,
    replacing only the partitions present in ``df``.

    Writer tasks take contiguous ranges of (value, row hash), sized from a
    sample: small brands share a task, while a brand holding a third of all
    sales is split over several tasks by the hash. Files number about
    tasks + brands, and a retried task routes its rows the same way. An empty
    and a NULL value share the default partition and read back as NULL.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1024))
    (
        df.withColumn(partition_col, F.col(source_col))
        .repartitionByRange(F.col(partition_col), salt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(target)
    )


def read_partitioned(spark: SparkSession, target: str, schema: StructType, partition_col: str = "brand",
                     values=None) -> DataFrame:
    """Read the partitioned table; with ``values`` only those partitions are listed and read.

    The partition column is typed as text explicitly, so brand names that
    look like numbers stay text.
    """
    full = StructType(list(schema.fields) + [StructField(partition_col, StringType())])
    df = spark.read.schema(full).parquet(target)
    if values is not None:
        df = df.where(F.col(partition_col).isin(list(values)))
    return df

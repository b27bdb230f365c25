"""Starting streaming sinks, and tables that a stream keeps current.

Two kinds of tables are kept current after each micro-batch:

* *Published versions* (:func:`publish`): several reports written anew each
  time, visible together once all are complete. Versions take turns in a few
  folders, so old ones are replaced and the table doesn't grow.
* *A log of sums* (:func:`add_to_log`): counts whose keys grow with the data.
  A batch only writes its own sums. Sums merge like the digits of a counter:
  ``BASE`` batches into one part, ``BASE`` such parts into a larger one. So a
  row is rewritten once for each digit, and a reader adds up a few parts.

In both, a small marker that is written last names the newest complete
batch. A reader follows it and never sees a half-written batch, and a batch
that is replayed after a failure rewrites its own folders only. An output
folder belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopcast.session import gather

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
VERSIONS = 6  # published versions that exist at a time; a reader has until the last but one expires
BASE = 8  # parts of a log that merge into one


def start_sink(df: DataFrame, path: str, checkpoint: str, mode: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream ``df`` into a parquet table at ``path``; the checkpoint makes a
    restart resume without losing or repeating committed rows."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_publisher(
    df: DataFrame, checkpoint: str, mode: str, publish: Callable[[DataFrame, int], None], trigger: dict | None = None
) -> StreamingQuery:
    """Run ``publish(batch_df, batch_id)`` after each micro-batch.

    ``publish`` must be idempotent for a given batch id: after a failure the
    same batch is replayed.
    """
    return (
        df.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def mark_complete(spark: SparkSession, path: str, batch_id: int) -> None:
    """Name ``batch_id`` as complete. Markers take turns too, so the previous one stands until this one does."""
    marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{path}/complete/turn={batch_id % VERSIONS}")


def newest_complete(spark: SparkSession, path: str) -> int | None:
    """The newest complete batch under ``path``; None before the first."""
    try:
        markers = spark.read.schema("batch long").option("ignoreMissingFiles", "true").parquet(f"{path}/complete")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return markers.agg(F.max("batch")).first()[0]


def publish(path: str, batch_id: int, spark: SparkSession, write: Callable[[str], None]) -> None:
    """Let ``write(folder)`` write the reports of a batch, then make them visible together.

    The folder held the version ``VERSIONS`` batches ago, which expires now. A
    replayed batch that was complete already is left as it is.
    """
    done = newest_complete(spark, path)
    if done is None or done < batch_id:
        write(f"{path}/version={batch_id % VERSIONS}")
        mark_complete(spark, path, batch_id)


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest version written by :func:`publish`."""
    batch_id = newest_complete(spark, path)
    if batch_id is None:
        raise FileNotFoundError(f"nothing has been published under {path} yet")
    return f"{path}/version={batch_id % VERSIONS}"


def read_latest_version(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Report ``name`` of the newest version."""
    return spark.read.parquet(f"{latest_version(spark, path)}/{name}")


def part_folder(path: str, level: int, number: int) -> str:
    """Where the sums of batches ``number * BASE**level`` and on stand. A folder is used again only after a whole
    further round of parts, when readers of the old one are done."""
    return f"{path}/level={level}/part={number % (2 * BASE)}"


def current_parts(path: str, batches: int) -> list[str]:
    """The parts that together hold the first ``batches`` batches, large ones first."""
    level, out = 0, []
    while BASE**level <= batches:
        whole = batches // BASE**level
        out = [part_folder(path, level, n) for n in range(whole - whole % BASE, whole)] + out
        level += 1
    return out


def summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, a missing value being a key like any other, with the sum of each further column."""
    return gather(parts, *keys).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def add_to_log(sums: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Add a batch's sums per key to the log at ``path``, and merge the parts that are due."""
    spark = sums.sparkSession
    done = newest_complete(spark, path)
    if done is not None and done >= batch_id:
        return
    sums.write.mode("overwrite").parquet(part_folder(path, 0, batch_id))
    level, batches = 0, batch_id + 1
    while batches % BASE ** (level + 1) == 0:
        last = batches // BASE**level
        smaller = spark.read.schema(sums.schema).parquet(*[part_folder(path, level, n) for n in range(last - BASE, last)])
        level += 1
        summed(smaller, keys).write.mode("overwrite").parquet(part_folder(path, level, batches // BASE**level - 1))
    mark_complete(spark, path, batch_id)


def read_log(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current sum per key of a log; no rows before its first batch."""
    batch_id = newest_complete(spark, path)
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return summed(spark.read.schema(schema).parquet(*current_parts(path, batch_id + 1)), keys)

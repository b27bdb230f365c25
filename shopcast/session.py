"""Session-level helpers: shared work folders, size-checked broadcasts and tasks of a bounded size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension a join may broadcast, in rows and in bytes (measured as
# the length of each row's JSON text). A dimension proven within both bounds
# is shipped to every task; a larger one takes the shuffle path of the same
# operator. Override with the session options ``shopcast.broadcast.maxRows``
# and ``shopcast.broadcast.maxBytes``.
DEFAULT_BROADCAST_MAX_ROWS = 500_000
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("shopcast.broadcast.maxRows", str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("shopcast.broadcast.maxBytes", str(DEFAULT_BROADCAST_MAX_BYTES)))


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows totalling at most
    ``max_bytes`` bytes.

    One job reads at most ``max_rows + 1`` rows per task and measures them,
    so the check stays cheap even when the answer is "no".
    """
    spark = df.sparkSession
    limit = max_rows if max_rows is not None else broadcast_limit(spark)
    byte_limit = max_bytes if max_bytes is not None else broadcast_byte_limit(spark)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    stats = df.limit(limit + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length(F.to_json(row))), F.lit(0)).alias("b")
    ).collect()[0]
    return stats.n <= limit and stats.b <= byte_limit


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


# Rows that one task sorts or groups at a time.
TASK_ROWS = 250_000


def tasks_for(df: DataFrame) -> int:
    """The number of tasks among which ``df`` gives each about ``TASK_ROWS`` rows. Counting a stored table reads no column."""
    return max(1, -(-df.count() // TASK_ROWS))


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of each key in one task, and more tasks the more rows there are.

    For grouping by keys that hardly repeat. Counting them before the shuffle
    would save few rows and hold nearly every row of a task's input in
    memory; a group-by after this holds ``TASK_ROWS`` rows, however large the
    table is. A key that does repeat often takes one row of memory in its
    task. A stream is returned as it is.
    """
    return df if df.isStreaming else df.repartition(tasks_for(df), *keys)


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    The cluster names it; this library never invents one. Callers that run
    without a cluster setting (tests, local runs) set a checkpoint folder on
    the SparkContext first.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder that every executor can reach"
        )
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a parquet table in the shared folder and read it back.

    Used for a small intermediate result that several outputs reuse: it is
    computed once, and the outputs' lineage starts at the written table.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

"""Line streams: a log topic decoded to text, archived, and cut into minute windows.

Every job takes a streaming DataFrame with a message broker's columns
(``key, value, topic, partition, offset, timestamp, timestampType``): Kafka's
source gives exactly these, and a file source over stored messages gives the
same. Progress lives in the query's checkpoint, so a stopped job resumes where
it left off, and the file sinks commit each micro-batch once.

Windows are epoch-aligned, half-open ``[start, end)`` and follow the message
timestamp, not the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopcast.streaming.runs import start_sink

# Snapshots and window counts are produced once a minute, like their windows.
MINUTE_TRIGGER = {"processingTime": "1 minute"}


def read_line_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None, schema=None, **options) -> DataFrame:
    """Open a message stream.

    ``fmt='kafka'`` with options such as ``kafka.bootstrap.servers`` and
    ``subscribe`` reads a topic; consumer progress is kept by the query's
    checkpoint. Any file format (``'parquet'``, ``'json'``) reads stored
    messages from ``path`` with the given ``schema``.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def decode_lines(messages: DataFrame) -> DataFrame:
    """``key`` and ``line`` as UTF-8 text, with the message position and time."""
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("line"),
        "partition",
        "offset",
        "timestamp",
    )


def archive_lines(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded message to a parquet table, redeliveries included."""
    return start_sink(decode_lines(messages), path, checkpoint, "append", trigger)


def window_snapshots(messages: DataFrame, size: str = "1 minute", every: str | None = None) -> DataFrame:
    """Each message placed in the window holding its timestamp, as ``found``.

    With ``every`` shorter than ``size`` windows overlap, and a message stands in each that holds it.

    Stateless: duplicates and late messages all appear in their window.
    """
    w = F.window("timestamp", size, every)
    return messages.select(
        w.start.alias("window_start"), w.end.alias("window_end"), F.col("value").cast("string").alias("found")
    )


def write_snapshots(messages: DataFrame, path: str, checkpoint: str, size: str = "1 minute",
                    trigger: dict | None = None, every: str | None = None) -> StreamingQuery:
    """Write each window's snapshot lines to a parquet table."""
    return start_sink(window_snapshots(messages, size, every), path, checkpoint, "append", trigger or MINUTE_TRIGGER)


def window_counts(messages: DataFrame, size: str = "1 minute", lateness: str = "15 minutes",
                  every: str | None = None) -> DataFrame:
    """Messages per window, emitted once the watermark (latest timestamp
    minus ``lateness``) has passed the window's end; each window once. A
    window starts each ``every``, by default each ``size``."""
    w = F.window("timestamp", size, every)
    counted = messages.withWatermark("timestamp", lateness).groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines")


def write_window_counts(messages: DataFrame, path: str, checkpoint: str, size: str = "1 minute",
                        lateness: str = "15 minutes", trigger: dict | None = None, every: str | None = None) -> StreamingQuery:
    """Append final window counts to a parquet table."""
    return start_sink(window_counts(messages, size, lateness, every), path, checkpoint, "append", trigger or MINUTE_TRIGGER)


# The end of a request's line: a blank, the status, a blank and the time it took.
REQUEST = r" ([0-9]{3}) [0-9]+ms\z"


def error_rates(messages: DataFrame, size: str = "5 minutes", every: str = "1 minute", lateness: str = "15 minutes") -> DataFrame:
    """Requests per window, those that failed with a status from 500 to 599, and their share.

    A broker may deliver a message again. Of messages with one position only
    the first counts; the watermark (latest timestamp minus ``lateness``)
    bounds how long positions are remembered. It also closes the windows:
    each is emitted once, when it is final. Messages that are no requests
    move the watermark but are in no window.
    """
    once = messages.withWatermark("timestamp", lateness).dropDuplicates(["topic", "partition", "offset", "timestamp"])
    requests = once.select("timestamp", F.regexp_extract(F.col("value").cast("string"), REQUEST, 1).alias("status")).where("status != ''")
    counted = requests.groupBy(F.window("timestamp", size, every).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").startswith("5")).alias("errors")
    )
    rate = F.col("errors") / F.col("requests")
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "errors", rate.alias("error_rate"))


def write_error_rates(messages: DataFrame, path: str, checkpoint: str, size: str = "5 minutes", every: str = "1 minute",
                      lateness: str = "15 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Append the error rate of each final window to a parquet table."""
    return start_sink(error_rates(messages, size, every, lateness), path, checkpoint, "append", trigger or MINUTE_TRIGGER)


# Reference SQL (DuckDB) for the final tables of the line jobs.

LINE_STREAM_ARCHIVE_SQL = """
SELECT decode(key) AS key, decode(value) AS line, "partition", "offset", "timestamp" FROM line_messages
"""

MINUTE_LINE_SNAPSHOTS_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) AS window_end,
       decode(value) AS found
FROM line_messages
"""

MINUTE_LINE_COUNTS_SQL = """
SELECT * FROM (
  SELECT to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
         to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) AS window_end,
         CAST(COUNT(*) AS BIGINT) AS lines
  FROM line_messages GROUP BY 1, 2)
WHERE window_end <= (SELECT max("timestamp") FROM line_messages) - INTERVAL 15 MINUTE
"""

STOREFRONT_ERROR_RATE_SQL = """
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, decode(value) AS line FROM line_messages),
requests AS (SELECT ts, regexp_extract(line, ' ([0-9]{3}) [0-9]+ms\\z', 1) AS status FROM once),
placed AS (
  SELECT to_timestamp(floor(epoch(ts) / 60) * 60 - 60 * back) AS window_start, status
  FROM requests, range(5) r(back) WHERE status != '')
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS requests,
       count(*) FILTER (status LIKE '5%') AS errors, count(*) FILTER (status LIKE '5%') / CAST(count(*) AS DOUBLE) AS error_rate
FROM placed GROUP BY 1
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT max("timestamp") FROM line_messages) - INTERVAL 15 MINUTE
"""

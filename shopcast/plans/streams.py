"""Streaming jobs run to completion over a folder of parquet tables.

Each job streams a stored table (a file source stands in for the broker),
processes everything available, and returns the table it published. The
output and checkpoint folders are fresh folders under the cluster's shared
folder (``spark.checkpoint.dir``). In production the same operators run on a
Kafka source with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.session import work_folder
from shopcast.sources.tables import one_file, table, table_stream, tables
from shopcast.streaming import delivery as LD
from shopcast.streaming import lines as L
from shopcast.streaming.runs import read_latest_version

ONCE = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()


def line_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages of the line topic as a stream; a broker's topic is opened the same way."""
    stored = table(spark, folder, "line_messages")
    return L.read_line_stream(spark, "parquet", one_file(folder, "line_messages"), stored.schema)


def line_stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every message of the line topic as decoded text, resuming from the checkpoint."""
    out = work_folder(spark, "line_archive")
    _run(L.archive_lines(line_messages(spark, folder), f"{out}/table", f"{out}/checkpoint", ONCE))
    return spark.read.parquet(f"{out}/table")


def minute_line_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Each line placed in its one-minute window, duplicates and late lines included."""
    out = work_folder(spark, "minute_snapshots")
    _run(L.write_snapshots(line_messages(spark, folder), f"{out}/table", f"{out}/checkpoint",
                           trigger=ONCE))
    return spark.read.parquet(f"{out}/table")


def minute_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per one-minute window, emitted once 15 minutes of lateness have passed."""
    out = work_folder(spark, "minute_counts")
    _run(L.write_window_counts(line_messages(spark, folder), f"{out}/table", f"{out}/checkpoint",
                               lateness="15 minutes", trigger=ONCE))
    return spark.read.parquet(f"{out}/table")


def storefront_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute, the share of the last five minutes' requests that failed on the server."""
    out = work_folder(spark, "error_rate")
    _run(L.write_error_rates(line_messages(spark, folder), f"{out}/table", f"{out}/checkpoint", trigger=ONCE))
    return spark.read.parquet(f"{out}/table")


def hourly_campaign_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per campaign and event-time hour, emitted once 3 hours of lateness have passed."""
    out = work_folder(spark, "hourly_campaign")
    _run(LD.write_hourly_campaign_impressions(table_stream(spark, folder, "impressions"), f"{out}/table",
                                              f"{out}/checkpoint", lateness="3 hours", trigger=ONCE))
    return spark.read.parquet(f"{out}/table")


def live_impression_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time impression counts per address and audience values, kept current over the stream."""
    out = work_folder(spark, "live_counts")
    _run(LD.start_live_impression_counts(table_stream(spark, folder, "impressions"), f"{out}/counts",
                                         f"{out}/checkpoint", trigger=ONCE))
    return LD.read_live_impression_counts(spark, f"{out}/counts")


def _live_delivery(spark: SparkSession, folder: str, report: str, document: bool = False) -> DataFrame:
    """Stream the impressions through the live delivery job, publishing ``report``."""
    out = work_folder(spark, "live_delivery")
    blocks, names, bookings, shapes = tables(spark, folder, "ip_blocks", "region_names", "bookings", "region_shapes")
    _run(LD.start_live_delivery(table_stream(spark, folder, "impressions"), blocks, names, bookings,
                                f"{out}/reports", f"{out}/checkpoint", shapes=shapes, trigger=ONCE,
                                reports=(report,), document=document))
    return read_latest_version(spark, f"{out}/reports", report)


def live_campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per-campaign delivery kept current over the impression stream."""
    return _live_delivery(spark, folder, "campaign_delivery")


def live_state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Served and unserved states with their figures, kept current over the impression stream."""
    return _live_delivery(spark, folder, "state_coverage")


def live_delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Grand served, booked and booked-per-served totals, kept current over the impression stream."""
    return _live_delivery(spark, folder, "delivery_totals")


def live_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole delivery document once the stream is exhausted, with the rows of the batch report (the GeoJSON
    document is published beside it)."""
    return _live_delivery(spark, folder, "delivery_report", document=True)

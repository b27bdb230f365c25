"""Live impression counts and delivery reports over an impression stream.

* :func:`hourly_campaign_impressions` -- event-time hourly counts, emitted
  once the watermark closes an hour.
* :func:`start_live_impression_counts` -- all-time counts per address and
  audience values. Their key space grows with the data, so the stream keeps
  no state: each batch adds its own counts to a log whose parts merge as they
  grow in number (:func:`~shopcast.streaming.runs.add_to_log`).
* :func:`start_live_delivery` -- the delivery reports. Impressions are
  located and gated as they arrive (stream-static joins), and one streaming
  aggregate keeps the (state, city, campaign) grain with its counters and
  location. That state is bounded by the dimensions, not by the number of
  impressions, so each batch reads it whole (complete mode) and publishes
  every coarser report from it as one new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopcast.functions.audience import age_band, audience_sums
from shopcast.functions.ipv4 import ipv4_text_order
from shopcast.operators import delivery as D
from shopcast.operators.bookings import on_target
from shopcast.operators.geo import locate
from shopcast.operators.impressions import DIMENSIONS, impression_counts, select_impressions
from shopcast.plans.report import DeliveryDocument, write_feature_collection
from shopcast.streaming.runs import add_to_log, publish, read_log, start_publisher, start_sink


def hourly_campaign_impressions(impressions: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """Impressions per (event-time hour, campaign), final once the watermark
    (latest ``ts`` minus ``lateness``) passes the hour's end."""
    w = F.window("ts", "1 hour")
    counted = impressions.withWatermark("ts", lateness).groupBy(w.alias("w"), "campaign_name").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    return counted.select(F.col("w.start").alias("hour_start"), "campaign_name", "impressions")


def write_hourly_campaign_impressions(impressions: DataFrame, path: str, checkpoint: str, lateness: str = "3 hours",
                                      trigger: dict | None = None) -> StreamingQuery:
    """Append final hourly counts to a parquet table."""
    return start_sink(hourly_campaign_impressions(impressions, lateness), path, checkpoint, "append", trigger)


COUNTS = "ip string, campaign_name string, advertiser string, age string, segment string, gender string, rows long"


def start_live_impression_counts(impressions: DataFrame, path: str, checkpoint: str,
                                 advertiser: str | None = None, campaign: str | None = None,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep all-time impression counts per address and audience values current in the log at ``path``."""
    kept = select_impressions(impressions, advertiser, campaign).select(*DIMENSIONS)
    return start_publisher(kept, checkpoint, "append",
                           lambda df, i: add_to_log(impression_counts(df), path, i, list(DIMENSIONS)), trigger)


def read_live_impression_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts as of the last complete batch."""
    return read_log(spark, path, list(DIMENSIONS), StructType.fromDDL(COUNTS))


def live_delivery_grain(impressions: DataFrame, ip_blocks: DataFrame, region_names: DataFrame, bookings: DataFrame,
                        advertiser: str | None = None, campaign: str | None = None) -> DataFrame:
    """The streaming (state, city, campaign) aggregate of hits: served, the
    audience counters, and the smallest address's text-order key ``_k`` and
    location. Every aggregate is fixed-width, so the state store stays small."""
    kept = select_impressions(impressions, advertiser, campaign).select(
        "ip", "campaign_name", "advertiser", age_band(F.col("age")).alias("age_band"), "segment", "gender"
    )
    hits = on_target(locate(kept, ip_blocks, region_names), bookings)
    one = F.lit(1).cast("long")
    key = ipv4_text_order(F.col("ip"))
    return hits.groupBy("state", "city", "campaign_name").agg(
        F.count(F.lit(1)).alias("served"),
        *audience_sums(one),
        F.min(key).alias("_k"),
        F.min_by("lat", key).alias("lat"),
        F.min_by("lon", key).alias("lon"),
    )


# Reports published after every batch; with shapes, the GeoJSON document stands beside them as 'document'.
LIVE_REPORTS = ("campaign_delivery", "state_coverage", "delivery_totals", "state_features", "delivery_report")
SHAPED_REPORTS = ("state_features", "delivery_report")  # published only when shapes are given


def write_reports(fine: DataFrame, bookings: DataFrame, shapes: DataFrame | None, folder: str,
                  reports=LIVE_REPORTS, document: bool = True) -> None:
    """Write every delivery report derived from one state of the fine grain.

    The grain is written first and the reports are derived from that written
    table, so the batch's lineage ends there.
    """
    fine.write.mode("overwrite").parquet(f"{folder}/grain")
    doc = DeliveryDocument(fine.sparkSession.read.parquet(f"{folder}/grain"), bookings, shapes)
    for name in reports:
        if shapes is not None or name not in SHAPED_REPORTS:
            getattr(doc, name).write.mode("overwrite").parquet(f"{folder}/{name}")
    if document and shapes is not None:
        write_feature_collection(doc.features, doc.campaign_delivery, doc.delivery_totals, f"{folder}/document")


def start_live_delivery(impressions: DataFrame, ip_blocks: DataFrame, region_names: DataFrame, bookings: DataFrame,
                        out: str, checkpoint: str, shapes: DataFrame | None = None,
                        advertiser: str | None = None, campaign: str | None = None,
                        trigger: dict | None = None, reports=LIVE_REPORTS, document: bool = True) -> StreamingQuery:
    """Keep the delivery reports current as impressions arrive.

    ``reports`` names the reports to publish (default all of
    :data:`LIVE_REPORTS`); ``document`` also publishes the GeoJSON document
    when shapes are given. :func:`~shopcast.streaming.runs.read_latest_version`
    reads them.
    """
    fine = live_delivery_grain(impressions, ip_blocks, region_names, bookings, advertiser, campaign)
    return start_publisher(
        fine, checkpoint, "complete",
        lambda df, i: publish(out, i, df.sparkSession, lambda to: write_reports(df, bookings, shapes, to, reports, document)),
        trigger,
    )


# Reference SQL (DuckDB) for the final table of the hourly job.

HOURLY_CAMPAIGN_IMPRESSIONS_SQL = """
SELECT * FROM (
  SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, campaign_name,
         CAST(COUNT(*) AS BIGINT) AS impressions
  FROM impressions GROUP BY 1, 2)
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM impressions) - INTERVAL 3 HOUR
"""

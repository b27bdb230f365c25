"""Ad-delivery reports as jobs over a folder of parquet tables.

Each job takes ``(spark, folder)`` and reads ``impressions``, ``ip_blocks``,
``region_names``, ``bookings`` (and ``region_shapes`` or
``impression_rollups`` where needed) from ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators import bookings as B
from shopcast.operators import delivery as D
from shopcast.operators import impressions as I
from shopcast.plans import report
from shopcast.plans.report import load_document
from shopcast.session import materialize, work_folder
from shopcast.sources.shapes import shape_rows
from shopcast.sources.tables import DELIVERY_TABLES, table, tables


def _lookups(spark: SparkSession, folder: str):
    return tables(spark, folder, *DELIVERY_TABLES)


def _hits(spark: SparkSession, folder: str, **filters) -> tuple[DataFrame, DataFrame]:
    impressions, blocks, names, bookings = _lookups(spark, folder)
    return D.weighted_hits(impressions, blocks, names, bookings, **filters), bookings


def _fine(spark: SparkSession, folder: str, **filters) -> tuple[DataFrame, DataFrame]:
    """The (state, city, campaign) grain, written once, for reports that use it several times."""
    hits, bookings = _hits(spark, folder, **filters)
    return materialize(D.city_campaign_grain(hits), "delivery_grain"), bookings


def located_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each impression that can be placed, with region, state, city and coordinates."""
    impressions, blocks, names, _ = _lookups(spark, folder)
    return D.located_impressions(impressions, blocks, names)


def on_target_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Located impressions whose campaign is booked in their state, one row per impression, with the viewer's
    age band: the hits."""
    return D.on_target_impressions(*_lookups(spark, folder))


def impression_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per viewer address and audience values over the whole log, as ``rows``."""
    return I.impression_counts(table(spark, folder, "impressions"))


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every two campaigns, how many viewer addresses saw both."""
    return I.campaign_audience_overlap(table(spark, folder, "impressions"))


def ip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per address text with the address's block location (NULL when malformed or uncovered)."""
    impressions, blocks = tables(spark, folder, "impressions", "ip_blocks")
    return I.ip_points(impressions, blocks)


def first_points_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's ``n`` smallest located address texts with their counts, locations and ``kept_total``,
    the sum of the kept counts."""
    impressions, blocks = tables(spark, folder, "impressions", "ip_blocks")
    return I.first_points_per_campaign(impressions, blocks, n=4)


def flatten_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(campaign_name, state, booked)`` row per list entry; repeated entries repeat, NULL counts stay
    NULL, an empty list gives no row."""
    return B.flatten_bookings(table(spark, folder, "bookings"))


def booked_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Booked total per campaign over all its states; an empty list gives 0."""
    return B.booked_by_campaign(table(spark, folder, "bookings"))


def booked_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Booked total per state name over all campaigns; NULL counts 0."""
    return B.booked_by_state(table(spark, folder, "bookings"))


def age_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per age band of the free-text age."""
    return I.age_band_counts(table(spark, folder, "impressions"))


def campaigns_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL campaign names that served any impression."""
    return I.campaigns_seen(table(spark, folder, "impressions"))


def states_reached(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct states with at least one on-target impression."""
    hits, _ = _hits(spark, folder)
    return D.states_reached(hits)


def audience_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Served hits and audience counters per advertiser."""
    hits, _ = _hits(spark, folder)
    return D.audience_breakdown(hits, ["advertiser"])


def campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per served campaign: counters, booked over all its states, a location."""
    return D.campaign_delivery(*_hits(spark, folder))


def selected_campaign_delivery(spark: SparkSession, folder: str, names=None) -> DataFrame:
    """Campaign delivery for ``names``; None or empty keeps every campaign."""
    hits, bookings = _hits(spark, folder, campaigns=names)
    return D.campaign_delivery(hits, bookings)


def advertiser_delivery(spark: SparkSession, folder: str, advertiser: str, start=None, end=None) -> DataFrame:
    """Per-campaign delivery for one advertiser over ``[start, end)``; a missing bound is open."""
    hits, bookings = _hits(spark, folder, advertiser=advertiser, start=start, end=end)
    return D.campaign_delivery(hits, bookings)


def top_advertiser_first_days(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Per-campaign delivery of the advertiser with the most impressions (ties by name) over the log's first
    ``days`` UTC days: the view a dashboard opens with."""
    impressions = table(spark, folder, "impressions")
    top = impressions.where("advertiser IS NOT NULL").groupBy("advertiser").count().orderBy(F.desc("count"), "advertiser").first()
    day = impressions.agg(F.min(F.floor(F.unix_micros("ts") / 86_400_000_000))).first()[0] or 0
    start = dt.datetime.fromtimestamp(day * 86_400, dt.timezone.utc)
    return advertiser_delivery(spark, folder, top.advertiser if top else "", start, start + dt.timedelta(days=days))


def state_campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per (state, served campaign): counters, that pair's booking, a location."""
    return D.state_campaign_delivery(*_hits(spark, folder))


def city_campaign_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per (state, city, served campaign): counters and a location; no booking."""
    hits, _ = _hits(spark, folder)
    return D.city_campaign_delivery(hits)


def state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per served state: served, booked over all campaigns, booked over the campaigns that served there, and a
    location."""
    return D.state_delivery(*_hits(spark, folder))


def delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row of grand totals: hits served, booked by served campaigns, booked per served."""
    return D.delivery_totals(campaign_delivery(spark, folder))


def unserved_states(spark: SparkSession, folder: str) -> DataFrame:
    """Booked states without any hit: served 0 and what was booked there."""
    return D.unserved_states(*_hits(spark, folder))


def state_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Served states with their figures, then unserved booked states."""
    fine, bookings = _fine(spark, folder)
    return D.state_coverage(D.state_delivery(None, bookings, fine), D.unserved_states(fine, bookings))


def state_density_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Map-legend class of each served or booked state from its served count."""
    return D.state_density_classes(state_coverage(spark, folder))


def state_features(spark: SparkSession, folder: str) -> DataFrame:
    """Covered states that have a shape, with served, booked, density class and geometry."""
    return D.attach_shapes(state_coverage(spark, folder), table(spark, folder, "region_shapes"))


def nested_state_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """One row per served state holding its campaigns, and its cities each holding their campaigns."""
    fine, bookings = _fine(spark, folder)
    return D.nest_delivery(
        D.state_delivery(None, bookings, fine),
        D.state_campaign_delivery(None, bookings, fine),
        D.city_campaign_delivery(None, fine),
    )


def state_audience_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and audience value: served, the state's booking of its served campaigns, and served / booked."""
    return D.state_audience_share(*_hits(spark, folder))


def city_audience_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (state, city): served and the hits within the counted values of gender, of age band and of segment."""
    hits, _ = _hits(spark, folder)
    return D.city_audience_totals(hits)


def campaign_matrix(spark: SparkSession, folder: str, by: str = "geo") -> DataFrame:
    """Campaign cross-tab cells against states (or gender, age band, segment), with a booked series."""
    fine, bookings = _fine(spark, folder)
    return D.campaign_matrix(None, bookings, by, fine=fine)


def state_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, the padded bounding box of its served cities' locations."""
    hits, _ = _hits(spark, folder)
    return D.state_extent(hits, pad=0.8)


def impression_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions per (campaign, reason they were or were not counted as hits)."""
    return I.impression_drop_reasons(*_lookups(spark, folder))


def impression_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Raw impressions pre-counted per UTC hour and audience values, in the event store's shape."""
    return I.impression_hourly_rollup(table(spark, folder, "impressions"))


def campaign_reach_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per (campaign, UTC day): exact impressions and estimated distinct addresses (HyperLogLog++, fixed
    memory per group however hot the group)."""
    return I.campaign_reach_estimate(table(spark, folder, "impressions"))


def rollup_campaign_served(spark: SparkSession, folder: str) -> DataFrame:
    """Served impressions per (hour, campaign) summed from pre-counted groups, and the number of groups."""
    return I.rollup_campaign_served(table(spark, folder, "impression_rollups"))


def read_grouped_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The event store's pre-counted impression groups, one flat row per group."""
    return I.grouped_counts(table(spark, folder, "impression_rollups"))


def read_region_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """GeoJSON state features, one row per feature with name, geometry type and coordinates text."""
    return shape_rows(table(spark, folder, "region_shapes"))


def delivery_report(spark: SparkSession, folder: str, advertiser: str | None = None, campaign: str | None = None) -> DataFrame:
    """The whole delivery document, optionally of one advertiser or campaign: state features with their campaigns
    and cities, campaign summaries and the grand total, told apart by ``section``."""
    return load_document(spark, folder, advertiser=advertiser, campaign=campaign).delivery_report


def write_feature_collection(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the document as a GeoJSON FeatureCollection, one feature per state, and read its features back."""
    doc = load_document(spark, folder)
    path = path or work_folder(spark, "feature_collection")
    report.write_feature_collection(doc.features, doc.campaign_delivery, doc.delivery_totals, path)
    return report.read_feature_collection(spark, path)


def booking_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Per booked (campaign, state) with more than 0 booked: served hits, what remains to deliver (never below
    0) and the fill rate served / booked. Pairs that never served are listed with served 0."""
    return D.booking_fill(*_hits(spark, folder))


def campaign_pacing(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per booked (campaign, state): delivery against the flight time elapsed at ``as_of``, by default the log's latest time."""
    impressions, blocks, regions, bookings = tables(spark, folder, *DELIVERY_TABLES)
    instant = F.unix_micros(F.lit(as_of)) if as_of else F.lit(impressions.agg(F.max(F.unix_micros("ts"))).first()[0]).cast("long")
    hits = D.on_target_impressions(impressions, blocks, regions, bookings)
    return D.campaign_pacing(hits, bookings, table(spark, folder, "campaign_flights"), instant)


def billable_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per (campaign, state, day): the hits that fall within the booking and can be charged, and those beyond it."""
    impressions, blocks, regions, bookings = _lookups(spark, folder)
    return D.billable_impressions(D.on_target_impressions(impressions, blocks, regions, bookings), bookings)


def campaign_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each campaign was shown to the same address, and what a cap on that would save."""
    return I.campaign_frequency(table(spark, folder, "impressions"))


def viewer_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The most impressions each address was served within any minute, to find machine-made traffic."""
    return I.viewer_bursts(table(spark, folder, "impressions"))

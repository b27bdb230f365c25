"""Campaign delivery: impressions served against impressions booked.

A *hit* is an impression that is located (its IPv4 address falls in a geo
block whose region has a state name and whose latitude is known) and on
target (its campaign is booked in that state for more than 0 impressions).
Off-target and unlocated impressions count nowhere, not even in totals.

Every delivery figure is a sum over hits, so the log is first counted per
(address, campaign, advertiser, age band, segment, gender) -- partial
aggregation collapses a hot address before any shuffle -- and the lookups run
on those counts (:func:`weighted_hits`, column ``rows``). The reports are
then rolled up from one finest grain, (state, city, campaign), computed by a
single aggregation: coarser grains sum its counters and take the minimum of
its locations. A group's location is that of its hit with the smallest
address text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.audience import AUDIENCE_COUNTERS, age_band, audience_sums, density_class
from shopcast.operators.bookings import attach_booked, booked_by_state, booked_pairs, on_target
from shopcast.functions.ipv4 import ipv4_text_order
from shopcast.functions.periods import utc_date
from shopcast.operators.geo import block_buckets, extent, locate, placeable_blocks
from shopcast.operators.impressions import select_campaigns, select_impressions, within_interval
from shopcast.session import checked_broadcast, fits_broadcast

COUNTERS = tuple(name for name, _, _ in AUDIENCE_COUNTERS)
LOCATED_COLUMNS = ("ts", "ip", "campaign_name", "advertiser", "age", "segment", "gender",
                   "region_code", "state", "city", "lat", "lon")


def located_impressions(impressions: DataFrame, ip_blocks: DataFrame, region_names: DataFrame) -> DataFrame:
    """Each impression that can be placed, with region, state, city and coordinates."""
    return locate(impressions, ip_blocks, region_names).select(*LOCATED_COLUMNS)


def on_target_impressions(
    impressions: DataFrame, ip_blocks: DataFrame, region_names: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Located impressions whose campaign is booked in their state, one row per
    impression, with the viewer's age band: the hits."""
    hits = on_target(located_impressions(impressions, ip_blocks, region_names), bookings)
    return hits.select("ts", "ip", "campaign_name", "advertiser", "age", age_band(F.col("age")).alias("age_band"),
                       "segment", "gender", "region_code", "state", "city", "lat", "lon")


# The grain weighted hits are counted to; the address itself is not in it.
HIT_GROUP = ("state", "city", "campaign_name", "advertiser", "age_band", "segment", "gender")


def weighted_hits(
    impressions: DataFrame,
    ip_blocks: DataFrame,
    region_names: DataFrame,
    bookings: DataFrame,
    advertiser: str | None = None,
    campaign: str | None = None,
    start=None,
    end=None,
    campaigns=None,
) -> DataFrame:
    """Hits counted per (state, city, campaign, advertiser, age band, segment,
    gender): ``rows`` is the number of hits, and ``_k``, ``lat``, ``lon`` are
    the text-order key and location of the group's smallest address.

    Optional filters (pushed down to the scan): one advertiser, one of its
    campaigns, a half-open time range, a set of campaign names.

    When the placeable blocks are proven small, every impression is placed
    and gated map-side by broadcast joins and aggregated straight to that
    grain: the address is not a key, so a hot address disappears in the
    partial aggregate and the shuffle is bounded by the dimensions. Otherwise
    impressions are first counted per address and audience values (the
    map-side combine collapses a hot address), and only those counts are
    shuffled against the blocks.
    """
    kept = select_impressions(impressions, advertiser, campaign)
    kept = select_campaigns(within_interval(kept, start, end), campaigns)
    rows = kept.select("ip", "campaign_name", "advertiser", age_band(F.col("age")).alias("age_band"), "segment", "gender")
    small = fits_broadcast(block_buckets(placeable_blocks(ip_blocks, region_names)))
    if small:
        rows = rows.withColumn("rows", F.lit(1).cast("long"))
    else:
        rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows"))
    hits = on_target(locate(rows, ip_blocks, region_names, broadcast=small), bookings)
    key = ipv4_text_order(F.col("ip"))
    return hits.groupBy(*HIT_GROUP).agg(
        F.sum("rows").alias("rows"),
        F.min(key).alias("_k"),
        F.min_by("lat", key).alias("lat"),
        F.min_by("lon", key).alias("lon"),
    )


def _location() -> list:
    """The smallest-address key ``_k`` and that address's location, from keyed rows."""
    return [F.min("_k").alias("_k"), F.min_by("lat", "_k").alias("lat"), F.min_by("lon", "_k").alias("lon")]


def _grain(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Served, the eight audience counters and the location per ``keys``."""
    w = F.col("rows")
    return hits.groupBy(*keys).agg(F.sum(w).alias("served"), *audience_sums(w), *_location())


def _rollup(fine: DataFrame, keys: list[str]) -> DataFrame:
    """A coarser grain from a finer one: counters add, the smallest address wins."""
    return fine.groupBy(*keys).agg(
        F.sum("served").alias("served"), *[F.sum(c).alias(c) for c in COUNTERS], *_location()
    )


def _loc(df: DataFrame) -> list:
    return [F.col("lat"), F.col("lon")]


def city_campaign_grain(hits: DataFrame) -> DataFrame:
    """The finest report grain: one row per (state, city, campaign) with the
    smallest-address key ``_k`` and its location."""
    return _grain(hits, ["state", "city", "campaign_name"])


def audience_breakdown(hits: DataFrame, keys) -> DataFrame:
    """Served and the eight audience counters at a caller-chosen grain."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _grain(hits, keys).select(*keys, "served", *COUNTERS)


def campaign_delivery(hits: DataFrame, bookings: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per served campaign: counters, booked over all its states, a location."""
    grain = _rollup(fine, ["campaign_name"]) if fine is not None else _grain(hits, ["campaign_name"])
    j = attach_booked(grain, bookings, "campaign_name")
    return j.select("campaign_name", "served", *COUNTERS, "booked", *_loc(j))


def state_campaign_delivery(hits: DataFrame, bookings: DataFrame, fine: DataFrame | None = None, keep_loc=False) -> DataFrame:
    """Per (state, served campaign): counters, that pair's booking, a location."""
    grain = _rollup(fine, ["state", "campaign_name"]) if fine is not None else _grain(hits, ["state", "campaign_name"])
    j = attach_booked(grain, bookings, ["campaign_name", "state"])
    cols = ["state", "campaign_name", "served", *COUNTERS, "booked"]
    return j.select(*cols, *(["_k", "lat", "lon"] if keep_loc else _loc(j)))


def city_campaign_delivery(hits: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per (state, city, served campaign): counters and a location; no booking."""
    grain = fine if fine is not None else city_campaign_grain(hits)
    return grain.select("state", "city", "campaign_name", "served", *COUNTERS, *_loc(grain))


def state_delivery(hits: DataFrame, bookings: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per served state: served, booked over all campaigns, booked over the
    campaigns that served there, and a location."""
    pairs = state_campaign_delivery(hits, bookings, fine, keep_loc=True)
    per_state = pairs.groupBy("state").agg(
        F.sum("served").alias("served"), F.sum("booked").alias("booked_served"), *_location()
    )
    j = attach_booked(per_state, bookings, "state")
    return j.select("state", "served", "booked", "booked_served", *_loc(j))


def delivery_totals(campaigns: DataFrame) -> DataFrame:
    """One row: total served, total booked by served campaigns, booked per served."""
    t = campaigns.agg(
        F.coalesce(F.sum("served"), F.lit(0)).alias("served"), F.coalesce(F.sum("booked"), F.lit(0)).alias("booked")
    )
    return t.select("served", "booked", F.try_divide(F.col("booked").cast("double"), F.col("served")).alias("booked_per_served"))


def states_reached(hits: DataFrame) -> DataFrame:
    """The distinct states with at least one hit."""
    return hits.select("state").distinct()


def unserved_states(hits: DataFrame, bookings: DataFrame) -> DataFrame:
    """Booked states without any hit: served 0 and what was booked there."""
    booked = booked_by_state(bookings)
    served = states_reached(hits)
    left = booked.join(served, "state", "left_anti")
    return left.select("state", F.lit(0).cast("long").alias("served"), "booked")


def state_coverage(served_states: DataFrame, unserved: DataFrame) -> DataFrame:
    """Served states with their figures, then unserved booked states."""
    return served_states.unionByName(unserved, allowMissingColumns=True).select(
        "state", "served", "booked", "booked_served", "lat", "lon"
    )


def state_density_classes(coverage: DataFrame, breaks=None) -> DataFrame:
    """The map-legend class of each covered state from its served count."""
    cls = density_class(F.col("served")) if breaks is None else density_class(F.col("served"), breaks)
    return coverage.select("state", F.coalesce(F.col("served"), F.lit(0)).alias("served"), cls.alias("density_class"))


def attach_shapes(coverage: DataFrame, shapes: DataFrame) -> DataFrame:
    """Covered states that have a shape, with served, booked, class and geometry.
    A state with several shapes gives one row per shape; states without a shape drop out."""
    s = shapes.select(
        F.col("properties.name").alias("state"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )
    j = coverage.join(checked_broadcast(s), "state")
    return j.select("state", "served", "booked", density_class(F.col("served")).alias("density_class"),
                    "geometry_type", "coordinates")


def one_feature_per_state(features: DataFrame) -> DataFrame:
    """Rows of :func:`attach_shapes` with one geometry per state.

    Different geometries of a state become one MultiPolygon with the polygons of all; equal ones count once and
    missing ones add nothing, so a state may be left without a geometry.
    """
    text = F.to_json(F.parse_json("coordinates"))
    shape = F.when(F.col("coordinates").isNotNull(), F.struct(F.col("geometry_type").alias("type"), text.alias("coordinates")))
    merged = features.groupBy("state", "served", "booked", "density_class").agg(F.sort_array(F.collect_set(shape)).alias("shapes"))

    def polygons(s: Column) -> Column:
        return F.when(s["type"] == "MultiPolygon", F.from_json(s["coordinates"], "array<string>")).otherwise(F.array(s["coordinates"]))

    several = F.size("shapes") > 1
    all_polygons = F.array_distinct(F.flatten(F.transform("shapes", polygons)))
    return merged.select(
        "state", "served", "booked", "density_class",
        F.when(several, F.lit("MultiPolygon")).otherwise(F.try_element_at("shapes", F.lit(1))["type"]).alias("geometry_type"),
        F.when(several, F.concat(F.lit("["), F.array_join(all_polygons, ","), F.lit("]")))
        .otherwise(F.try_element_at("shapes", F.lit(1))["coordinates"]).alias("coordinates"),
    )


def state_audience_share(hits: DataFrame, bookings: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per state and audience value: served, the state's booking of its served
    campaigns, and served / booked."""
    pairs = state_campaign_delivery(hits, bookings, fine)
    per_state = pairs.groupBy("state").agg(*[F.sum(c).alias(c) for c in COUNTERS], F.sum("booked").alias("booked"))
    dims = {"gender": "gender", "age_band": "age", "segment": "segment"}
    cells = F.array(*[
        F.struct(F.lit(dims[src]).alias("dimension"), F.lit(val).alias("value"), F.col(name).alias("served"))
        for name, src, val in AUDIENCE_COUNTERS
    ])
    long = per_state.select("state", "booked", F.explode(cells).alias("c"))
    return long.select(
        "state", "c.dimension", "c.value", "c.served", "booked",
        F.try_divide(F.col("c.served").cast("double"), F.col("booked")).alias("share"),
    )


def city_audience_totals(hits: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per (state, city): served and the hits within the counted values of
    gender, of age band and of segment."""
    grain = _rollup(fine, ["state", "city"]) if fine is not None else _grain(hits, ["state", "city"])
    return grain.select(
        "state", "city", "served",
        (F.col("male") + F.col("female")).alias("gender_total"),
        (F.col("age_10_30") + F.col("age_31_50") + F.col("age_51_above")).alias("age_total"),
        (F.col("business") + F.col("politics") + F.col("news")).alias("segment_total"),
    )


# Series of the campaign matrix per breakdown: (series label, counter column).
MATRIX_SERIES = {
    "gender": (("Male", "male"), ("Female", "female")),
    "age": (("grp_10_30", "age_10_30"), ("grp_31_50", "age_31_50"), ("grp_51_above", "age_51_above")),
    "segment": (("Business", "business"), ("Politics", "politics"), ("News", "news")),
}


def campaign_matrix(hits: DataFrame, bookings: DataFrame, by: str = "geo", fine: DataFrame | None = None) -> DataFrame:
    """Cross-tab cells (series, campaign, value) of served campaigns against a
    breakdown, with a 'booked' series; absent cells are 0.

    For 'gender', 'age' and 'segment' every campaign row already carries all
    counters. For 'geo' each campaign is spread over the served states, a list
    bounded by the region names.
    """
    campaigns = campaign_delivery(hits, bookings, fine)
    booked = campaigns.select(F.lit("booked").alias("series"), "campaign_name", F.col("booked").alias("value"))
    if by in MATRIX_SERIES:
        cells = F.array(*[F.struct(F.lit(label).alias("series"), F.col(col).alias("value")) for label, col in MATRIX_SERIES[by]])
        values = campaigns.select("campaign_name", F.explode(cells).alias("c")).select("c.series", "campaign_name", "c.value")
        return booked.unionByName(values)
    if by != "geo":
        raise ValueError("by must be 'geo', 'gender', 'age' or 'segment'")
    pairs = state_campaign_delivery(hits, bookings, fine).select("state", F.col("campaign_name").alias("campaign"), "served")
    states = [r.state for r in pairs.select("state").distinct().collect()]  # no more than the region names
    if not states:
        return booked
    grid = campaigns.select(F.explode(F.array(*map(F.lit, states))).alias("series"), "campaign_name")
    same = F.col("series").eqNullSafe(F.col("state")) & F.col("campaign_name").eqNullSafe(F.col("campaign"))
    values = grid.join(pairs, same, "left").select("series", "campaign_name", F.coalesce("served", F.lit(0)).cast("long").alias("value"))
    return booked.unionByName(values)


def state_extent(hits: DataFrame, pad: float = 0.8, fine: DataFrame | None = None) -> DataFrame:
    """Per state, the padded bounding box of its (state, city, campaign) locations."""
    points = city_campaign_delivery(hits, fine)
    return extent(points, "state", pad)


def nest_delivery(states: DataFrame, state_campaigns: DataFrame, city_campaigns: DataFrame) -> DataFrame:
    """One row per served state holding its campaigns, and its cities each
    holding their campaigns, every list sorted by name (NULL city first).

    Lists are bounded by the dimensions -- campaigns per state by the
    bookings, cities per state by the geo blocks -- not by the impressions.
    """
    camps = state_campaigns.groupBy("state").agg(
        F.sort_array(F.collect_list(F.struct("campaign_name", "served", "booked"))).alias("campaigns")
    )
    per_city = city_campaigns.groupBy("state", "city").agg(
        F.sort_array(F.collect_list(F.struct("campaign_name", "served"))).alias("campaigns")
    )
    cities = per_city.groupBy("state").agg(F.sort_array(F.collect_list(F.struct("city", "campaigns"))).alias("cities"))
    return states.select("state", "served").join(camps, "state", "left").join(cities, "state", "left")


def booking_fill(hits: DataFrame, bookings: DataFrame, fine: DataFrame | None = None) -> DataFrame:
    """Per booked (campaign, state) with more than 0 booked: served hits,
    what remains to deliver (never below 0) and the fill rate served / booked.
    Pairs that never served are listed with served 0."""
    served = (_rollup(fine, ["state", "campaign_name"]) if fine is not None
              else _grain(hits, ["state", "campaign_name"])).select("state", "campaign_name", "served")
    booked = booked_pairs(bookings).where(F.col("booked") > 0)
    j = booked.join(served, ["campaign_name", "state"], "left")
    s = F.coalesce(F.col("served"), F.lit(0).cast("long"))
    return j.select(
        "campaign_name", "state", "booked", s.alias("served"),
        F.greatest(F.col("booked") - s, F.lit(0).cast("long")).alias("remaining"),
        (s.cast("double") / F.col("booked")).alias("fill_rate"),
    )


def campaign_pacing(hits: DataFrame, bookings: DataFrame, flights: DataFrame, as_of: Column) -> DataFrame:
    """Per booked (campaign, state): the share of its impressions delivered by ``as_of`` (UTC microseconds) against the
    share of the campaign's flight elapsed then, and the one over the other.

    ``hits`` are on-target impressions. A flight runs from the start of its first UTC day to the end of its last; one
    that is missing, lacks a date or ends before it starts has no elapsed share.
    """
    day = 86_400_000_000
    counted = hits.where(F.unix_micros("ts") <= as_of).groupBy(F.col("campaign_name").alias("c"), F.col("state").alias("s"))
    booked = booked_pairs(bookings).where(F.col("booked") > 0)
    same = F.col("campaign_name").eqNullSafe(F.col("c")) & F.col("state").eqNullSafe(F.col("s"))
    pairs = booked.join(counted.agg(F.count(F.lit(1)).alias("n")), same, "left")
    start, end = F.unix_date("flight_start") * day, (F.unix_date("flight_end") + 1) * day
    share = F.when(end > start, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (as_of - start) / (end - start))))
    delivered = F.coalesce("n", F.lit(0).cast("long"))
    out = pairs.join(flights.select("campaign_name", share.alias("elapsed_share")), "campaign_name", "left").select(
        "campaign_name", "state", "booked", delivered.alias("delivered"), (delivered / F.col("booked")).alias("delivered_share"), "elapsed_share"
    )
    return out.withColumn("pace", F.when(F.col("elapsed_share") > 0, F.col("delivered_share") / F.col("elapsed_share")))


def billable_impressions(hits: DataFrame, bookings: DataFrame) -> DataFrame:
    """The daily invoice basis per (campaign, state, UTC day): hits within what the pair booked, in order of time, are
    ``billable``, all later ones ``over_delivered``.

    ``hits`` are on-target impressions. They are counted per day first: what
    earlier days used up of the booking decides how much of a day's count is
    left to charge, so single hits are never put in order.
    """
    keys = ["campaign_name", "state"]
    daily = hits.groupBy(*keys, utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("served"))
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.col("booked") - F.coalesce(F.sum("served").over(earlier), F.lit(0)), F.lit(0))
    billed = attach_booked(daily, bookings, keys).withColumn("billable", F.least(left, F.col("served")))
    return billed.select(*keys, "day", "booked", "served", "billable", (F.col("served") - F.col("billable")).alias("over_delivered"))

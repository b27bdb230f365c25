"""Impression log operators: filters, counts, hourly groups, reach and audits.

Impressions are the largest table, and one carrier address may hold a large
share of it. Every operator here counts first and joins lookups only onto
those counts. Counts by few columns collapse a hot address or campaign to one
row per task before the shuffle; counts by all audience values, which hardly
repeat, are made after it, in tasks of a bounded size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.audience import age_band
from shopcast.functions.ipv4 import ipv4_to_long
from shopcast.functions.periods import epoch_hour, utc_date
from shopcast.operators.bookings import booked_pairs
from shopcast.operators.geo import block_buckets, geolocate, name_regions
from shopcast.session import checked_broadcast, fits_broadcast, gather, tasks_for

DIMENSIONS = ("ip", "campaign_name", "advertiser", "age", "segment", "gender")


def select_impressions(df: DataFrame, advertiser: str | None = None, campaign: str | None = None) -> DataFrame:
    """No filter; rows of one advertiser; or rows of one advertiser's campaign.

    ``campaign`` applies only together with ``advertiser``. Equality is exact.
    """
    if advertiser is None:
        return df
    cond = F.col("advertiser") == F.lit(advertiser)
    if campaign is not None:
        cond = cond & (F.col("campaign_name") == F.lit(campaign))
    return df.where(cond)


def within_interval(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Keep rows with ``start <= ts < end``; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(ts) >= _ts_lit(start))
    if end is not None:
        df = df.where(F.col(ts) < _ts_lit(end))
    return df


def _ts_lit(v) -> Column:
    if isinstance(v, str):
        v = dt.datetime.fromisoformat(v)
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        v = v.replace(tzinfo=dt.timezone.utc)
    return F.lit(v)


def select_campaigns(df: DataFrame, names=None) -> DataFrame:
    """Keep rows whose campaign is in ``names``; None or empty keeps all."""
    if not names:
        return df
    return df.where(F.col("campaign_name").isin(list(names)))


def impression_counts(
    impressions: DataFrame, advertiser: str | None = None, campaign: str | None = None, start=None, end=None
) -> DataFrame:
    """Impressions per (ip, campaign, advertiser, age, segment, gender) in one
    bucket for the whole range, as ``rows``."""
    kept = within_interval(select_impressions(impressions, advertiser, campaign), start, end)
    return gather(kept.select(*DIMENSIONS), *DIMENSIONS).groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("rows"))


def impression_hourly_rollup(impressions: DataFrame, version: str = "v1") -> DataFrame:
    """Impressions pre-counted per UTC hour and audience dimensions, in the
    event store's grouped shape ``version, timestamp, event{..., rows, ip}``."""
    keys = ("timestamp", *DIMENSIONS)
    placed = impressions.select(epoch_hour(F.col("ts")).alias("timestamp"), *DIMENSIONS)
    hourly = gather(placed, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    event = F.struct(
        F.col("campaign_name").alias("campaignname"),
        "segment",
        "age",
        "gender",
        "advertiser",
        "rows",
        "ip",
    )
    return hourly.select(F.lit(version).alias("version"), "timestamp", event.alias("event"))


def grouped_counts(rollups: DataFrame) -> DataFrame:
    """Flatten event-store groups to one row per group; ``version`` is dropped."""
    return rollups.select("timestamp", "event.campaignname", "event.segment", "event.age", "event.gender",
                          "event.advertiser", "event.rows", "event.ip")


def rollup_campaign_served(rollups: DataFrame) -> DataFrame:
    """Served per (hour, campaign) from pre-counted groups: the sum of group
    counts (NULL adds nothing, 0 when all NULL) and the number of groups."""
    return rollups.groupBy("timestamp", F.col("event.campaignname").alias("campaignname")).agg(
        F.coalesce(F.sum("event.rows"), F.lit(0)).alias("served"), F.count(F.lit(1)).alias("groups")
    )


def campaign_reach_estimate(impressions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per (campaign, UTC day): exact impressions and estimated distinct
    addresses (HyperLogLog++, fixed memory per group however hot the group)."""
    daily = impressions.where(F.col("campaign_name").isNotNull()).groupBy(
        "campaign_name", utc_date(F.col("ts")).alias("day")
    ).agg(F.count(F.lit(1)).alias("impressions"), F.approx_count_distinct("ip", relative_error).alias("_reach"))
    return daily.select("campaign_name", "day", "impressions", F.least("_reach", "impressions").alias("reach"))


def age_band_counts(impressions: DataFrame) -> DataFrame:
    """Impressions per age band of the free-text age."""
    return impressions.groupBy(age_band(F.col("age")).alias("age_band")).agg(F.count(F.lit(1)).alias("impressions"))


def distinct_values(df: DataFrame, col: str, keep_null: bool = False) -> DataFrame:
    """The distinct values of one column."""
    out = df.select(col)
    if not keep_null:
        out = out.where(F.col(col).isNotNull())
    return out.distinct()


def campaigns_seen(impressions: DataFrame) -> DataFrame:
    """Distinct non-NULL campaign names that served any impression."""
    return distinct_values(impressions, "campaign_name")


PIECE = 64  # campaigns of an audience whose pairs are counted together


def campaign_audience_overlap(impressions: DataFrame) -> DataFrame:
    """For every two campaigns with a common address: how many addresses each reached, how many both did, and that
    number's share of the smaller reach (``overlap``). ``campaign_a`` comes first in text order.

    Addresses are never compared with each other. Those that saw the same
    campaigns form one audience, and an audience's pairs are counted once,
    with its number of addresses. The pairs of an audience that saw very many
    campaigns are dealt out in pieces, so no task gets them all.
    """
    seen = impressions.where(F.col("campaign_name").isNotNull() & F.col("ip").isNotNull()).select("campaign_name", "ip").distinct()
    reach = seen.groupBy("campaign_name").agg(F.count(F.lit(1)).alias("reach"))
    audiences = (
        seen.groupBy("ip").agg(F.sort_array(F.collect_list("campaign_name")).alias("names"))
        .where(F.size("names") > 1)
        .groupBy("names").agg(F.count(F.lit(1)).alias("addresses"))
    )
    pieces = audiences.select("names", "addresses", F.explode(F.sequence(F.lit(1), F.size("names"), F.lit(PIECE))).alias("start"))
    firsts = pieces.repartition("names", "start").select(
        "names", "addresses", "start", F.posexplode(F.slice("names", F.col("start"), F.lit(PIECE))).alias("place", "campaign_a")
    )
    after = F.slice("names", F.col("start") + F.col("place") + 1, F.size("names"))
    pairs = firsts.select("campaign_a", F.explode(after).alias("campaign_b"), "addresses")
    shared = pairs.groupBy("campaign_a", "campaign_b").agg(F.sum("addresses").alias("shared"))
    named = lambda side: reach.select(F.col("campaign_name").alias(f"campaign_{side}"), F.col("reach").alias(f"reach_{side}"))
    both = shared.join(named("a"), "campaign_a").join(named("b"), "campaign_b")
    overlap = F.col("shared") / F.least("reach_a", "reach_b")
    return both.select("campaign_a", "campaign_b", "reach_a", "reach_b", "shared", overlap.alias("overlap"))


def campaign_frequency(impressions: DataFrame) -> DataFrame:
    """How often each campaign was shown to the same address: per number of ``times``, the addresses (``viewers``)
    that got exactly that many, and the impressions a cap at that number would have saved (``over_cap``).

    Impressions are counted per address first, then addresses per count. A
    campaign has few different counts (a million of them would take half a
    trillion impressions), so the running sums over them stay small however
    large its audience is.
    """
    shown = impressions.where(F.col("campaign_name").isNotNull() & F.col("ip").isNotNull())
    counts = shown.groupBy("campaign_name", "ip").agg(F.count(F.lit(1)).alias("times"))
    viewers = counts.groupBy("campaign_name", "times").agg(F.count(F.lit(1)).alias("viewers"))
    above = Window.partitionBy("campaign_name").orderBy(F.col("times").desc()).rowsBetween(Window.unboundedPreceding, -1)
    saved = F.sum(F.col("times") * F.col("viewers")).over(above) - F.col("times") * F.sum("viewers").over(above)
    return viewers.select("campaign_name", "times", "viewers", F.coalesce(saved, F.lit(0)).alias("over_cap"))


STRETCH = 10  # spans of time in one piece of an address's log


def viewer_bursts(impressions: DataFrame, span: int = 60) -> DataFrame:
    """Per address text: its impressions, the most of them within any ``span`` seconds (``peak``), and the earliest
    impression from which that many follow (``peak_start``).

    The stretch ``[t, t + span)`` may start at any impression. It holds as
    many rows as lie before its end less those before its start, so a running
    count read at both places gives it in one pass, however dense the log is.
    An address's log is cut into pieces of time. Each piece also gets the
    rows of the ``span`` after it, so no stretch is cut short, and an address
    with very many rows is spread over tasks. A longer log gets more tasks,
    not larger ones.
    """
    us = span * 1_000_000
    piece = F.floor(F.col("at") / F.lit(us * STRETCH)).cast("long")
    rows = impressions.where(F.col("ip").isNotNull()).select("ip", F.unix_micros("ts").alias("at")).withColumn("piece", piece)
    reaches_back = F.col("at") - F.col("piece") * us * STRETCH < us
    held = F.when(reaches_back, F.array(F.col("piece"), F.col("piece") - 1)).otherwise(F.array("piece"))
    placed = rows.select("ip", "at", F.col("piece").alias("own"), F.explode(held).alias("piece"))
    placed = placed.repartition(tasks_for(impressions), "ip", "piece")
    # Each row marks the start of a stretch and its end; only the start counts as a row.
    marks = placed.select("ip", "piece", "at", (F.col("own") == F.col("piece")).alias("starts"),
                          F.explode(F.array(F.lit(0), F.lit(us))).alias("after"))
    before = Window.partitionBy("ip", "piece").orderBy("mark").rangeBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum(F.when(F.col("after") == 0, 1).otherwise(0)).over(before), F.lit(0))
    counted = marks.withColumn("mark", F.col("at") + F.col("after")).withColumn("passed", passed).where("starts")
    at_end, at_start = (F.max(F.when(c, F.col("passed"))) for c in (F.col("after") > 0, F.col("after") == 0))
    stretches = counted.groupBy("ip", "piece", "at").agg(F.count_if(F.col("after") == 0).alias("n"), (at_end - at_start).alias("peak"))
    best = F.max(F.struct("peak", (-F.col("at")).alias("back")))
    viewers = stretches.groupBy("ip").agg(F.sum("n").alias("impressions"), best.alias("best"))
    return viewers.select("ip", "impressions", F.col("best.peak").alias("peak"), F.timestamp_micros(-F.col("best.back")).alias("peak_start"))


def ip_points(impressions: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Impressions per address text with the address's block location (NULL
    when malformed or uncovered)."""
    counts = impressions.groupBy("ip").agg(F.count(F.lit(1)).alias("count"))
    located = geolocate(counts, ip_blocks, how="left")
    return located.select("ip", "lat", "lon", "count")


def first_points_per_campaign(impressions: DataFrame, ip_blocks: DataFrame, n: int = 4) -> DataFrame:
    """Each campaign's ``n`` smallest located address texts with their counts,
    locations and ``kept_total``, the sum of the kept counts.

    The rank filter lets Spark cut each task's rows to the first ``n`` per
    campaign before the shuffle, so a campaign with millions of addresses
    still sends only ``n`` rows per task to the final ranking.
    """
    points = (
        impressions.where(F.col("campaign_name").isNotNull())
        .groupBy("campaign_name", "ip")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    points = geolocate(points, ip_blocks, how="inner")
    w = Window.partitionBy("campaign_name").orderBy("ip")
    kept = points.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    total = Window.partitionBy("campaign_name")
    return kept.select("campaign_name", "ip", "lat", "lon", "count", F.sum("count").over(total).alias("kept_total"))


# First reason that applies to an impression, in the order they are checked.
DROP_REASONS = ("bad_ip", "no_block", "no_state", "no_lat", "off_target", "hit")


def impression_drop_reasons(
    impressions: DataFrame, ip_blocks: DataFrame, region_names: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Impressions per (campaign, reason they were or were not counted as hits).

    The reason depends only on (campaign, address). When the blocks are
    proven small, each impression is classified map-side by broadcast lookups
    and only (campaign, reason) counts are shuffled; otherwise the log is
    first counted per (campaign, address), collapsing a hot address, and the
    lookups run on those counts.
    """
    small = fits_broadcast(block_buckets(ip_blocks))
    if small:
        counts = impressions.select("campaign_name", "ip", F.lit(1).cast("long").alias("n"))
    else:
        counts = impressions.groupBy("campaign_name", "ip").agg(F.count(F.lit(1)).alias("n"))
    blocks = geolocate(counts, ip_blocks, how="left", block_start="_blocked", broadcast=small)
    located = name_regions(blocks, region_names)
    booked = checked_broadcast(booked_pairs(bookings).select("campaign_name", "state", F.col("booked").alias("_booked")))
    j = located.join(booked, ["campaign_name", "state"], "left")
    reason = (
        F.when(ipv4_to_long(F.col("ip")).isNull(), F.lit("bad_ip"))
        .when(F.col("_blocked").isNull(), F.lit("no_block"))
        .when(F.col("state").isNull() | (F.col("state") == ""), F.lit("no_state"))
        .when(F.col("lat").isNull(), F.lit("no_lat"))
        .when(F.coalesce(F.col("_booked"), F.lit(0)) <= 0, F.lit("off_target"))
        .otherwise(F.lit("hit"))
    )
    return j.groupBy("campaign_name", reason.alias("reason")).agg(F.sum("n").alias("impressions"))

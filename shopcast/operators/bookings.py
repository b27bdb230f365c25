"""Booked impressions: campaigns with a nested list of (state, count) entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import checked_broadcast


def flatten_bookings(bookings: DataFrame) -> DataFrame:
    """One ``(campaign_name, state, booked)`` row per list entry; repeated
    entries repeat, NULL counts stay NULL, an empty list gives no row."""
    entries = bookings.select("campaign_name", F.explode("states").alias("e"))
    return entries.select("campaign_name", F.col("e.name").alias("state"), F.col("e.impression_booked").alias("booked"))


def booked_pairs(bookings: DataFrame) -> DataFrame:
    """Booked total per (campaign_name, state); repeats add, NULL counts 0."""
    return flatten_bookings(bookings).groupBy("campaign_name", "state").agg(
        F.sum(F.coalesce(F.col("booked"), F.lit(0))).alias("booked")
    )


def booked_by_campaign(bookings: DataFrame) -> DataFrame:
    """Booked total per campaign over all its states; an empty list gives 0."""
    entries = bookings.select("campaign_name", F.explode_outer("states").alias("e"))
    return entries.groupBy("campaign_name").agg(
        F.sum(F.coalesce(F.col("e.impression_booked"), F.lit(0))).alias("booked")
    )


def booked_by_state(bookings: DataFrame) -> DataFrame:
    """Booked total per state name over all campaigns; NULL counts 0."""
    return flatten_bookings(bookings).groupBy("state").agg(F.sum(F.coalesce(F.col("booked"), F.lit(0))).alias("booked"))


def on_target(df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Keep rows whose (campaign_name, state) has more than 0 booked."""
    booked = booked_pairs(bookings).where(F.col("booked") > 0).select("campaign_name", "state")
    return df.join(checked_broadcast(booked), ["campaign_name", "state"], "left_semi")


def attach_booked(served: DataFrame, bookings: DataFrame, keys) -> DataFrame:
    """Add ``booked`` at the grain of ``keys`` ('campaign_name', 'state' or
    both): bookings summed to that grain, 0 where nothing is booked."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if keys == ["campaign_name"]:
        booked = booked_by_campaign(bookings)
    elif keys == ["state"]:
        booked = booked_by_state(bookings)
    else:
        booked = booked_pairs(bookings).select(*keys, "booked")
    j = served.join(checked_broadcast(booked), keys, "left")
    return j.withColumn("booked", F.coalesce(F.col("booked"), F.lit(0).cast("long")))

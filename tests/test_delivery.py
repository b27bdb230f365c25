"""Delivery and impression reports against reference SQL on the test tables."""

from __future__ import annotations

import json

import pytest
from conftest import assert_same_rows, norm_rows
from pyspark.sql import functions as F

from shopcast.operators import delivery as D
from shopcast.operators import delivery_sql as Q
from shopcast.plans import delivery as P

CASES = [
    ("located_impressions", Q.LOCATED_IMPRESSIONS_SQL),
    ("on_target_impressions", Q.ON_TARGET_IMPRESSIONS_SQL),
    ("states_reached", Q.STATES_REACHED_SQL),
    ("audience_breakdown", Q.AUDIENCE_BREAKDOWN_SQL),
    ("campaign_delivery", Q.CAMPAIGN_DELIVERY_SQL),
    ("selected_campaign_delivery", Q.CAMPAIGN_DELIVERY_SQL),
    ("state_campaign_delivery", Q.STATE_CAMPAIGN_DELIVERY_SQL),
    ("city_campaign_delivery", Q.CITY_CAMPAIGN_DELIVERY_SQL),
    ("state_delivery", Q.STATE_DELIVERY_SQL),
    ("unserved_states", Q.UNSERVED_STATES_SQL),
    ("state_coverage", Q.STATE_COVERAGE_SQL),
    ("state_density_classes", Q.STATE_DENSITY_CLASSES_SQL),
    ("state_features", Q.STATE_FEATURES_SQL),
    ("delivery_totals", Q.DELIVERY_TOTALS_SQL),
    ("city_audience_totals", Q.CITY_AUDIENCE_TOTALS_SQL),
    ("state_audience_share", Q.STATE_AUDIENCE_SHARE_SQL),
    ("state_extent", Q.STATE_EXTENT_SQL),
    ("campaign_matrix", Q.CAMPAIGN_MATRIX_GEO_SQL),
    ("top_advertiser_first_days", Q.ADVERTISER_DELIVERY_SQL),
    ("impression_counts", Q.IMPRESSION_COUNTS_SQL),
    ("ip_points", Q.IP_POINTS_SQL),
    ("first_points_per_campaign", Q.FIRST_POINTS_PER_CAMPAIGN_SQL),
    ("flatten_bookings", Q.FLATTEN_BOOKINGS_SQL),
    ("booked_by_campaign", Q.BOOKED_BY_CAMPAIGN_SQL),
    ("booked_by_state", Q.BOOKED_BY_STATE_SQL),
    ("age_band_counts", Q.AGE_BAND_COUNTS_SQL),
    ("campaigns_seen", Q.CAMPAIGNS_SEEN_SQL),
    ("rollup_campaign_served", Q.ROLLUP_CAMPAIGN_SERVED_SQL),
    ("read_grouped_counts", Q.READ_GROUPED_COUNTS_SQL),
    ("impression_hourly_rollup", Q.IMPRESSION_HOURLY_ROLLUP_SQL),
    ("impression_drop_reasons", Q.IMPRESSION_DROP_REASONS_SQL),
    ("read_region_shapes", Q.READ_REGION_SHAPES_SQL),
    ("booking_fill", Q.BOOKING_FILL_SQL),
    ("campaign_audience_overlap", Q.CAMPAIGN_AUDIENCE_OVERLAP_SQL),
    ("billable_impressions", Q.BILLABLE_IMPRESSIONS_SQL),
    ("campaign_frequency", Q.CAMPAIGN_FREQUENCY_SQL),
    ("viewer_bursts", Q.VIEWER_BURSTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd), duck_odd, sql)


def test_reach_estimate_accuracy(spark, sf001, duck_sf001):
    est = {(r.campaign_name, str(r.day)): (r.impressions, r.reach) for r in P.campaign_reach_estimate(spark, sf001).collect()}
    exact = duck_sf001.execute(
        "SELECT campaign_name, CAST(CAST(ts AT TIME ZONE 'UTC' AS DATE) AS VARCHAR), COUNT(*), COUNT(DISTINCT ip) "
        "FROM impressions WHERE campaign_name IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(est) == len(exact)
    good = 0
    for name, day, n, distinct in exact:
        impressions, reach = est[(name, day)]
        assert impressions == n and reach <= impressions
        good += abs(reach - distinct) <= 0.05 * max(distinct, 1)
    assert good >= 0.95 * len(exact)


def test_nested_delivery_flattens_back(spark, sf001):
    nested = P.nested_state_delivery(spark, sf001)
    camps = nested.select("state", F.inline("campaigns")).collect()
    flat = P.state_campaign_delivery(spark, sf001).select("state", "campaign_name", "served", "booked").collect()
    assert sorted(map(tuple, camps)) == sorted(map(tuple, flat))
    cities = nested.select("state", F.inline("cities")).select("state", "city", F.inline("campaigns")).collect()
    flat_c = P.city_campaign_delivery(spark, sf001).select("state", "city", "campaign_name", "served").collect()
    assert sorted(map(repr, map(tuple, cities))) == sorted(map(repr, map(tuple, flat_c)))
    for row in nested.collect():
        names = [c.campaign_name for c in row.campaigns]
        assert names == sorted(names)
        city_names = [c.city for c in row.cities]
        assert city_names == sorted(city_names, key=lambda c: (c is not None, c or ""))


def _features(df):
    return sorted((r.state, r.served, r.booked, r.density_class, r.geometry_type, json.loads(r.coordinates)) for r in df.collect())


def test_delivery_report_holds_all_sections(spark, sf001):
    report = P.delivery_report(spark, sf001)
    states = report.where("section = 'state'")
    assert _features(states) == _features(P.state_features(spark, sf001))
    assert states.where("served > 0 AND (campaigns IS NULL OR cities IS NULL)").count() == 0
    for section, flat in (("campaign", P.campaign_delivery(spark, sf001)), ("total", P.delivery_totals(spark, sf001))):
        rows = report.where(F.col("section") == section).select(flat.columns)
        assert norm_rows(rows.collect()) == norm_rows(flat.collect())


def test_delivery_report_of_one_campaign(spark, sf001):
    whole = {r.campaign_name: r.served for r in P.campaign_delivery(spark, sf001).collect()}
    name = max(whole, key=lambda n: (whole[n], n))
    report = P.delivery_report(spark, sf001, campaign=name)
    assert [(r.campaign_name, r.served) for r in report.where("section = 'campaign'").collect()] == [(name, whole[name])]
    assert report.where("section = 'total'").first().served == whole[name]


def test_one_feature_per_state_merges_geometries(spark):
    one, two = "[[[0,0],[1,0],[1,1],[0,0]]]", "[[[5,5],[6,5],[6,6],[5,5]]]"
    rows = [
        ("Twice", "Polygon", one), ("Twice", "Polygon", one.replace(",", ", ")),
        ("Islands", "Polygon", one), ("Islands", "MultiPolygon", f"[{two},{one}]"), ("Islands", None, None),
        ("Nowhere", None, None),
    ]
    features = spark.createDataFrame(
        [(state, 3, 9, 0, kind, text) for state, kind, text in rows],
        "state string, served long, booked long, density_class int, geometry_type string, coordinates string",
    )
    got = {r.state: (r.geometry_type, r.coordinates and sorted(json.loads(r.coordinates))) for r in D.one_feature_per_state(features).collect()}
    assert got == {
        "Twice": ("Polygon", json.loads(one)),
        "Islands": ("MultiPolygon", [json.loads(one), json.loads(two)]),
        "Nowhere": (None, None),
    }


def test_matrix_breakdowns_are_dense(spark, sf001):
    campaigns = P.campaign_delivery(spark, sf001).count()
    for by, series in (("gender", 2), ("age", 3), ("segment", 3)):
        m = P.campaign_matrix(spark, sf001, by=by)
        assert m.count() == campaigns * (series + 1)


def test_hits_survive_skew_path(spark, sf001):
    """With broadcasts refused, the shuffle join plans give the same hits."""
    want = P.campaign_delivery(spark, sf001).collect()
    want_reasons = P.impression_drop_reasons(spark, sf001).collect()
    spark.conf.set("shopcast.broadcast.maxRows", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = P.campaign_delivery(spark, sf001)
        plan = df._jdf.queryExecution().executedPlan().toString()
        got = df.collect()
        got_reasons = P.impression_drop_reasons(spark, sf001).collect()
    finally:
        spark.conf.unset("shopcast.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" not in plan
    assert sorted(map(repr, want)) == sorted(map(repr, got))
    assert sorted(map(repr, want_reasons)) == sorted(map(repr, got_reasons))


def test_advertiser_delivery_covers_all_days_without_bounds(spark, sf001):
    from shopcast.operators import delivery as D
    from shopcast.sources.tables import tables

    hits = D.on_target_impressions(*tables(spark, sf001, "impressions", "ip_blocks", "region_names", "bookings"))
    name = P.table(spark, sf001, "impressions").where("advertiser IS NOT NULL").first().advertiser
    served = P.advertiser_delivery(spark, sf001, name).agg(F.sum("served")).first()[0] or 0
    assert served == hits.where(F.col("advertiser") == name).count()


def test_pacing_adds_up_and_follows_the_flight(spark, sf001):
    from shopcast.operators import delivery as D

    paced = P.campaign_pacing(spark, sf001)
    got = {r.campaign_name: r.n for r in paced.groupBy("campaign_name").agg(F.sum("delivered").alias("n")).collect() if r.n}
    assert got == {r.campaign_name: r.served for r in P.campaign_delivery(spark, sf001).collect()}
    # Made-up flights around noon of 1970-01-03.
    bookings = spark.createDataFrame([(c, [("X", 4)]) for c in "abcd"], "campaign_name string, states array<struct<name: string, impression_booked: bigint>>")
    hits = spark.sql("SELECT 'a' AS campaign_name, 'X' AS state, timestamp_micros(5) AS ts")
    flights = spark.sql("SELECT * FROM VALUES ('a', DATE'1970-01-01', DATE'1970-01-05'), ('b', DATE'1970-02-01', DATE'1970-02-02'), ('c', DATE'1970-01-02', NULL) AS f(campaign_name, flight_start, flight_end)")
    rows = {r.campaign_name: tuple(r)[2:] for r in D.campaign_pacing(hits, bookings, flights, F.lit(216_000_000_000)).collect()}
    assert rows == {"a": (4, 1, 0.25, 0.5, 0.5), "b": (4, 0, 0.0, 0.0, None), "c": (4, 0, 0.0, None, None), "d": (4, 0, 0.0, None, None)}


def test_audiences_larger_than_a_piece(spark):
    """One address saw 150 campaigns: all their pairs share it, and the work is dealt out in three pieces."""
    from shopcast.operators import impressions as I

    rows = [(f"c{i:03d}", "1.1.1.1") for i in range(150)] * 2 + [("c000", "2.2.2.2"), ("c149", "2.2.2.2"), ("c149", "3.3.3.3"), (None, "1.1.1.1"), ("c000", None)]
    got = I.campaign_audience_overlap(spark.createDataFrame(rows, "campaign_name string, ip string")).collect()
    assert len(got) == 150 * 149 // 2 == len({(r.campaign_a, r.campaign_b) for r in got if r.campaign_a < r.campaign_b})
    assert {tuple(r) for r in got if r.shared > 1} == {("c000", "c149", 2, 3, 2, 1.0)}


def test_busy_prefixes_and_malformed_addresses_are_spread(spark):
    """Half of the rows have one address, a third share its prefix and the rest is malformed: the join without a
    broadcast places them like the one with it, and no task gets many of them."""
    from shopcast.operators.geo import geolocate

    ip = F.when(F.col("id") % 2 == 0, "10.1.2.3").when(F.col("id") % 3 == 0, F.lit("no address")).otherwise(
        F.concat(F.lit("10.1."), F.col("id") % 200, F.lit("."), F.col("id") % 256)
    )
    rows = spark.range(0, 40_000, 1, 20).select("id", ip.alias("ip"))
    blocks = [(167837696 + 256 * i, 167837696 + 256 * i + 255, "AA", f"c{i}", 1.0, 2.0) for i in range(100)]
    blocks = spark.createDataFrame(blocks, "ip_start long, ip_end long, region_code string, city string, lat double, lon double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k) for k in settings}
    for how in ("left", "inner"):
        want = norm_rows(geolocate(rows, blocks, how=how, broadcast=True).collect())
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            split = geolocate(rows, blocks, how=how, broadcast=False, busy=1000)
            assert norm_rows(split.collect()) == want
            tasks = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
            assert max(tasks) < sum(tasks) / 4
        finally:
            for k, v in old.items():
                spark.conf.set(k, v)


@pytest.mark.parametrize("span", [1, 7, 60])
def test_bursts_across_pieces_of_time(spark, span):
    """A dense address, ties and times before 1970, against every stretch counted by itself."""
    import random

    from shopcast.operators import impressions as I

    rng = random.Random(span)
    second = 1_000_000
    rows = [("a", rng.randrange(-40 * span, 40 * span) * second // 4) for _ in range(400)]
    rows += [("edge", 0), ("edge", span * second), ("tie", 5), ("tie", 5), ("late", 10 * span * second - 1), ("late", 10 * span * second)]
    df = spark.createDataFrame(rows + [(None, 1)], "ip string, us long").select("ip", F.timestamp_micros("us").alias("ts"))
    got = {r.ip: (r.impressions, r.peak, r.at) for r in I.viewer_bursts(df, span).withColumn("at", F.unix_micros("peak_start")).collect()}
    want = {}
    for ip in {r[0] for r in rows}:
        at = [t for i, t in rows if i == ip]
        peak, back = max((sum(t <= x < t + span * second for x in at), -t) for t in at)
        want[ip] = (len(at), peak, -back)
    assert got == want


@pytest.fixture
def long_log(spark, monkeypatch):
    """2,000 different impressions, where a task is to hold about 100."""
    monkeypatch.setattr("shopcast.session.TASK_ROWS", 100)
    text = F.col("id").cast("string")
    return spark.range(2000).select(F.timestamp_seconds("id").alias("ts"), text.alias("ip"), *[text.alias(c) for c in ("campaign_name", "advertiser", "age", "segment", "gender")])


def test_bursts_take_more_tasks_for_a_longer_log(long_log):
    import re

    from shopcast.operators import impressions as I

    plan = I.viewer_bursts(long_log)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(ip#\d+, piece#\d+L, (\d+)\)", plan) == ["20"]


@pytest.mark.parametrize("name", ["impression_counts", "impression_hourly_rollup"])
def test_counts_take_more_tasks_for_a_longer_log(long_log, name):
    from shopcast.operators import impressions as I

    groups = getattr(I, name)(long_log).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in groups) == 2000
    assert max(r["count"] for r in groups) < 200


def test_bookings_are_used_up_in_order_of_time(spark):
    days = [2, 1, 1, 3, 2, 2]  # in order of arrival
    hits = spark.createDataFrame([("c", "X", d * 86_400_000_000) for d in days] + [("d", "X", 0)], "campaign_name string, state string, us long")
    hits = hits.select("campaign_name", "state", F.timestamp_micros("us").alias("ts"))
    bookings = spark.createDataFrame([("c", [("X", 3), ("X", 1), ("X", None)]), ("d", [("X", 5)])], "campaign_name string, states array<struct<name: string, impression_booked: bigint>>")
    got = sorted((r.campaign_name, r.day.day, r.booked, r.served, r.billable, r.over_delivered) for r in D.billable_impressions(hits, bookings).collect())
    assert got == [("c", 2, 4, 2, 2, 0), ("c", 3, 4, 3, 2, 1), ("c", 4, 4, 1, 0, 1), ("d", 1, 5, 1, 1, 0)]

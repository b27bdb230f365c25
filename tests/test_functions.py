"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopcast.functions.audience import age_band, density_class, leading_int
from shopcast.functions.ipv4 import ipv4_to_long
from shopcast.functions.periods import epoch_hour, utc_date, with_text_period


def test_ipv4_parsing(spark):
    # Made-up addresses, malformed on purpose, for the test.
    rows = [
        ("10.0.0.1", 167772161),
        ("255.255.255.255", 4294967295),
        ("0.0.0.0", 0),
        ("10.0.1", None),  # three parts
        ("256.1.1.1", None),  # out of range
        (" 10.0.0.1", None),  # padded
        ("10.0.0.1\n", None),  # trailing line break
        ("2001:db8::1", None),  # IPv6
        ("1.2.3.4.5", None),
        ("1234.1.1.1", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "ip string, want long")
    got = df.select(ipv4_to_long(F.col("ip")).alias("n"), "want").collect()
    assert [r.n for r in got] == [r.want for r in got]


def test_age_band_and_leading_int(spark):
    # Made-up free-text ages, some deliberately unparsable, for the test.
    rows = [
        ("13", 13, "grp_10_30"), ("30", 30, "grp_10_30"), ("31", 31, "grp_31_50"), ("50", 50, "grp_31_50"),
        ("51", 51, "grp_51_above"), ("101", 101, "grp_51_above"), ("40.5", 40, "grp_31_50"), ("27x", 27, "grp_10_30"),
        ("  45", 45, "grp_31_50"), ("-1", -1, ""), ("-0", 0, "grp_10_30"), ("0", 0, "grp_10_30"), ("007", 7, "grp_10_30"),
        ("n/a", None, ""), ("", None, ""), (None, None, ""), ("+5", None, ""),
        ("99999999999999999999999", None, "grp_51_above"), ("-99999999999999999999", None, ""),
    ]
    df = spark.createDataFrame(rows, "age string, n long, band string")
    got = df.select(leading_int(F.col("age")).alias("n2"), age_band(F.col("age")).alias("b2"), "n", "band").collect()
    for r in got:
        assert r.b2 == r.band
        assert r.n2 == r.n


def test_density_class(spark):
    df = spark.createDataFrame([(None,), (0,), (10,), (11,), (1000,), (1001,)], "served long")
    assert [r.c for r in df.select(density_class(F.col("served")).alias("c")).collect()] == [0, 0, 0, 1, 6, 7]


def test_periods(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-06-01T23:30:00+00:00",)], "t string").select(F.to_timestamp("t").alias("ts"))
        r = df.select(epoch_hour(F.col("ts")).alias("h"), utc_date(F.col("ts")).alias("d")).collect()[0]
        assert str(r.d) == "2026-06-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = spark.createDataFrame([("2013-03-05 10:00:00",), (None,)], "d string")
    got = with_text_period(text, "d").collect()
    assert (got[0].year, got[0].month) == ("2013", "03")
    assert (got[1].year, got[1].month) == (None, None)


def test_ip_text_order_key_sorts_like_text(spark):
    from shopcast.functions.ipv4 import ipv4_text_order

    ips = ["10.0.0.10", "10.0.0.2", "1.2.3.4", "100.0.0.1", "10.0.0.1", "255.255.255.255", "0.0.0.0", "10.0.0.100",
           "9.9.9.9", "10.10.10.10", "10.0.10.0"]
    df = spark.createDataFrame([(i,) for i in ips], "ip string")
    keyed = sorted(df.select("ip", ipv4_text_order(F.col("ip")).alias("k")).collect(), key=lambda r: r.k)
    assert [r.ip for r in keyed] == sorted(ips)


def test_nested_keys_round_trip_and_incomplete_rows(spark):
    from shopcast.functions.keys import flatten_keys, nest_keys
    from shopcast.operators.sales import drop_incomplete

    df = spark.createDataFrame([(2013, 1, "Acme", 5), (None, None, None, None)], "year int, month int, brand string, v long")
    nested = nest_keys(df, ["year", "month", "brand"])
    assert nested.columns == ["group", "v"]
    assert sorted(map(repr, flatten_keys(nested).collect())) == sorted(map(repr, df.collect()))
    assert drop_incomplete(df, ["year", "v"]).count() == 1

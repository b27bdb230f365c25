"""Reports on the stored storefront log."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shopcast.operators.storefront import RESPONSE_TIMES_SQL, response_times
from shopcast.plans.storefront import storefront_response_times


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_matches_sql(spark, request, size):
    assert_same_rows(storefront_response_times(spark, request.getfixturevalue(size)), request.getfixturevalue(f"duck_{size}"), RESPONSE_TIMES_SQL)


def test_pages_percentiles_and_repeated_messages(spark):
    """Made-up log lines, all delivered twice."""
    lines = [f"GET /item/{i} 200 {i}ms" for i in range(1, 101)] + [
        "GET /cart?id=1 500 7ms", "GET /cart 200 1234567890ms", "GET /cart 200 9ms\n", "GET /cart 20 9ms", "PING 200 3ms", "GET / 404 5ms", "", None]
    rows = [("log", 0, i, None if v is None else v.encode()) for i, v in enumerate(lines)] * 2
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn("timestamp", F.timestamp_micros(F.lit(1)))
    got = {r.page: tuple(r)[2:] for r in response_times(df).collect()}
    assert got == {"/item": (100, 50, 95, 99), "/cart": (1, 7, 7, 7), None: (1, 3, 3, 3), "/": (1, 5, 5, 5)}

"""Physical plans: every batch report runs JVM-side, without Python UDFs,
cartesian products or nested-loop joins, and scans only the columns it needs."""

from __future__ import annotations

import inspect

import pytest

from shopcast.plans import delivery, sales

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    out = []
    for module in (sales, delivery):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if name in ("write_feature_collection", "brand_revenue_partitioned_refresh", "brand_revenue_for_brands", "advertiser_delivery"):
                continue  # these write before they plan; covered by their own tests
            out.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("name,fn", JOBS, ids=[j[0] for j in JOBS])
def test_plan_stays_in_the_jvm(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_broadcast_join_and_pruned_scan(spark, sf001):
    from shopcast.operators.sales import join_product_broadcast
    from shopcast.sources.tables import table

    sale, product = table(spark, sf001, "sale"), table(spark, sf001, "product")
    df = join_product_broadcast(sale.select("product_id", "item_purchased"), product.select("id", "price"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<item_purchased:int,product_id:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,price:int>" in plan


def test_campaign_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = delivery.selected_campaign_delivery(spark, sf001, names=["Spring Wylo 25", "Autumn Tabar 27"])
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "In(campaign_name, [Autumn Tabar 27,Spring Wylo 25])" in plan


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from shopcast.session import fits_broadcast

    # Made-up dimension rows for the test.
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "id long, name string")
    assert fits_broadcast(df, max_rows=50, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=49, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=50, max_bytes=1_000)
    assert fits_broadcast(df.where("id < 0"), max_rows=0, max_bytes=0)

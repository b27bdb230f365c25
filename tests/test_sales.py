"""Sales and stock reports against reference SQL, plus small exact cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from shopcast.operators import sales as S
from shopcast.operators import stock as K
from shopcast.operators.forecast import expected_units
from shopcast.operators.product_classes import PRODUCT_ABC_CLASSES_SQL
from shopcast.operators.sale_checks import SALE_STATUS_SQL
from shopcast.plans import sales as P

CASES = [
    ("sale_lines", S.SALE_LINES_SQL),
    ("revenue_by_year", S.REVENUE_BY_YEAR_SQL),
    ("revenue_by_month", S.REVENUE_BY_MONTH_SQL),
    ("revenue_by_brand_year", S.REVENUE_BY_BRAND_YEAR_SQL),
    ("revenue_by_brand_month", S.REVENUE_BY_BRAND_MONTH_SQL),
    ("revenue_by_product_month", S.REVENUE_BY_PRODUCT_MONTH_SQL),
    ("top_sellers", S.TOP_SELLERS_SQL),
    ("bottom_sellers", S.BOTTOM_SELLERS_SQL),
    ("revenue_by_text_month", S.REVENUE_BY_TEXT_MONTH_SQL),
    ("brand_month_revenue_grouped", S.BRAND_MONTH_REVENUE_GROUPED_SQL),
    ("sales_rollup_all_grains", S.SALES_ROLLUP_ALL_GRAINS_SQL),
    ("brand_attribution_gap", S.BRAND_ATTRIBUTION_GAP_SQL),
    ("units_sold_by_month", K.UNITS_SOLD_BY_MONTH_SQL),
    ("units_stocked_by_month", K.UNITS_STOCKED_BY_MONTH_SQL),
    ("stock_balance", K.STOCK_BALANCE_SQL),
    ("stock_left_by_lot", K.STOCK_LEFT_BY_LOT_SQL),
    ("stock_month_pairs", K.STOCK_MONTH_PAIRS_SQL),
    ("brand_share_by_month", S.BRAND_SHARE_BY_MONTH_SQL),
    ("stock_ledger", K.STOCK_LEDGER_SQL),
    ("stock_ageing", K.STOCK_AGEING_SQL),
    ("sales_warehouse_load", SALE_STATUS_SQL),
    ("product_abc_classes", PRODUCT_ABC_CLASSES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(P, name)(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, name, sql):
    assert_same_rows(getattr(P, name)(spark, odd), duck_odd, sql)


def test_timeline_is_sorted(spark, sf001, duck_sf001):
    assert_same_rows(P.revenue_timeline(spark, sf001), duck_sf001, S.REVENUE_TIMELINE_SQL, ordered=True)


def test_shuffle_path_equals_broadcast_path(spark, sf001):
    """Forcing the pre-aggregated shuffle join gives the same rows."""
    fast = P.revenue_by_product_month(spark, sf001).collect()
    spark.conf.set("shopcast.broadcast.maxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        slow_df = P.revenue_by_product_month(spark, sf001)
        plan = slow_df._jdf.queryExecution().executedPlan().toString()
        slow = slow_df.collect()
        lots = P.stock_left_by_lot(spark, sf001).count()
    finally:
        spark.conf.unset("shopcast.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(repr, fast)) == sorted(map(repr, slow))
    assert "BroadcastHashJoin" not in plan
    assert "HashAggregate(keys=[product_id" in plan
    assert lots == P.stock_left_by_lot(spark, sf001).count()


# Small exact case: four products, eight sales and five lots built here.
PRODUCTS = [
    (1, 0, "Acme", "Food", 10, "Tea", "250"),
    (2, 0, "Acme", "Food", 20, "Rice", "1000"),
    (3, 0, "Bolt", "Tools", None, "Saw", "900"),
    (4, 0, "Bolt", "Tools", 2000000000, "Press", "5kg"),
]
SALES = [
    (1, 0, "Acme", 3, 1, "2013-01-05 10:00:00"),
    (2, 0, "Acme", 2, 1, "2013-01-31 23:59:59"),
    (3, 0, "Other", 4, 1, "2013-02-01 00:00:00"),
    (4, 0, "Acme", 2, 2, "2013-02-10 12:00:00"),
    (5, 0, "Acme", None, 2, "2013-02-11 12:00:00"),
    (6, 0, "Bolt", 5, 3, "2014-03-01 09:00:00"),
    (7, 0, "Bolt", 2, 4, "2015-12-31 23:59:59"),
    (8, 0, "Acme", 9, 99, "2013-01-06 10:00:00"),
]
LOTS = [
    (1, 0, 10, 1, "2013-01-01 00:00:00"),
    (2, 0, 10, 1, "2013-01-15 00:00:00"),
    (3, 0, 3, 1, "2013-02-01 00:00:00"),
    (4, 0, 8, 3, "2014-03-01 00:00:00"),
    (5, 0, None, 2, "2013-02-01 00:00:00"),
]


@pytest.fixture(scope="module")
def small(spark):
    def ts(rows, i):
        return [r[:i] + (dt.datetime.fromisoformat(r[i]),) for r in rows]

    product = spark.createDataFrame(
        PRODUCTS, "id long, version tinyint, brand_name string, category string, price int, product_name string, weight string"
    )
    sale = spark.createDataFrame(
        ts(SALES, 5),
        "id long, version tinyint, brand_name string, item_purchased int, product_id long, purchase_date timestamp_ntz",
    )
    inventory = spark.createDataFrame(
        ts(LOTS, 4), "id long, version tinyint, inventory long, product_id long, production_date timestamp_ntz"
    )
    return sale, product, inventory


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_small_revenue_by_year(small):
    sale, product, _ = small
    assert sorted(S.revenue_by_year(sale, product).collect(), key=lambda r: r.year) == [
        (2013, 130),
        (2014, None),
        (2015, 4000000000),
    ]
    assert rows(S.revenue_by_year(sale, product, nulls="drop")) == [(2013, 130), (2015, 4000000000)]


def test_small_brand_attribution(small):
    sale, product, _ = small
    by_product = S.revenue_by_brand_year(sale, product).where("year = 2013").collect()
    assert [(r.brand_name, r.revenue) for r in by_product] == [("Acme", 130)]
    by_sale = S.revenue_by_sale_brand(sale, product, brand_col="brand_name").where("year = 2013")
    assert rows(by_sale.select("brand", "revenue")) == [("Acme", 90), ("Other", 40)]


def test_small_bottom_seller_tie(small):
    sale, product, _ = small
    r = S.bottom_sellers(sale, product, k=1).collect()[0]
    assert (r.rank, r.year, r.month, r.brand_name, r.product_name, r.revenue) == (1, 2013, 2, "Acme", "Rice", 40)


def test_small_stock_reports(small):
    sale, product, inventory = small
    lot = K.stock_left_by_lot(sale, product, inventory)
    got = rows(lot.select("product_id", "year", "month", "sold", "inventory", "stock_left"))
    assert got == [
        (1, 2013, 1, 10, 10, 0),
        (1, 2013, 2, 4, 3, -1),
        (2, 2013, 2, 2, None, None),
        (3, 2014, 3, 5, 8, 3),
    ]
    bal = rows(K.stock_balance(sale, product, inventory))
    assert bal == [(1, 2013, 1, 5, 20, 15), (1, 2013, 2, 4, 3, -1)]
    pairs = K.stock_month_pairs(sale, product, inventory)
    assert rows(pairs.select("product_id", "month", "stock_left")) == [(1, 1, -2), (1, 1, 15), (1, 2, -1), (1, 2, 16)]


def test_small_overflow_widened(small):
    sale, product, _ = small
    line = S.sale_lines(sale, product).where(F.col("sale_id") == 7).collect()[0]
    assert line.amount == 4_000_000_000


def test_stock_laws(spark, sf001):
    ledger = P.stock_ledger(spark, sf001).toPandas().sort_values(["product_id", "year", "month"])
    before = ledger.groupby("product_id").closing.shift(fill_value=0)
    assert (ledger.opening == before).all() and (ledger.closing == ledger.opening + ledger.stocked - ledger.sold).all()
    totals = ledger.groupby("product_id").agg({"stocked": "sum", "sold": "sum", "closing": "last"})
    assert (totals.closing == totals.stocked - totals.sold).all()
    aged = P.stock_ageing(spark, sf001).toPandas().sort_values(["product_id", "year", "month"])
    touched = aged[aged.remaining < aged.received]
    older = aged.groupby("product_id").remaining.cumsum() - aged.remaining
    assert (older[touched.index] == 0).all()


def test_forecast_beats_plain_guesses_and_ignores_later_sales(spark, sf001):
    units = P.units_sold_by_month(spark, sf001).checkpoint()
    found = expected_units(units).toPandas()
    found["at"] = found.year * 12 + found.month
    assert found.forecast.notna().all() and found.groupby("product_id").size().eq(13).all()
    assert found[found["at"] == found["at"].max()].actual.isna().all()
    sold = units.where("year IS NOT NULL").toPandas()
    sold["at"] = sold.year * 12 + sold.month + 1
    past = found[found.actual.notna()].merge(sold[["product_id", "at", "sold"]], "left", ["product_id", "at"]).fillna({"sold": 0})
    error = (past.forecast - past.actual).abs().sum()
    assert error <= 0.95 * past.actual.abs().sum() and error <= 0.95 * (past.sold - past.actual).abs().sum()
    cut = found["at"].max() - 5
    changed = units.withColumn("sold", F.when(F.col("year") * 12 + F.col("month") >= int(cut), F.lit(10**6)).otherwise(F.col("sold")))
    again = expected_units(changed).toPandas()
    keep = lambda rows: rows[rows.year * 12 + rows.month <= cut].sort_values(["product_id", "year", "month"]).forecast.tolist()
    assert keep(again) == keep(found)


def test_forecast_of_short_and_empty_histories(spark):
    schema = "product_id long, year int, month int, sold long"
    rows = [(1, 2015, 12, 4), (1, 2016, 1, 6), (2, 2016, 1, -5), (3, None, None, 9)]
    found = expected_units(spark.createDataFrame(rows, schema), judged=2).orderBy("product_id", "year", "month").collect()
    assert [tuple(r) for r in found] == [
        (1, 2015, 12, 0.0, 4), (1, 2016, 1, 4.0, 6), (1, 2016, 2, 5.0, None),
        (2, 2015, 12, 0.0, 0), (2, 2016, 1, 0.0, -5), (2, 2016, 2, 0.0, None),
    ]
    assert expected_units(spark.createDataFrame([], schema)).count() == 0


def test_loaded_sales_survive_a_rerun(spark, odd):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read = lambda: [sorted(map(repr, spark.read.parquet(f"{target}/{name}").collect())) for name in ("clean", "quarantine")]
    P.sales_warehouse_load(spark, odd, target)
    once = read()
    P.sales_warehouse_load(spark, odd, target)
    assert once == read() and all(once)
    clean = spark.read.parquet(f"{target}/clean")
    assert clean.count() == clean.select("id").distinct().count()
    assert "status" in spark.read.parquet(f"{target}/quarantine").columns


def test_classes_over_many_ranges_and_without_revenue(spark):
    """The first product past a limit still has the better class; equal revenues, returns and unsold products have a place."""
    from shopcast.operators.product_classes import product_abc_classes

    earned = [(5, 80), (1, 10), (2, 5), (9, 5), (3, 0), (4, -7)]
    product = spark.createDataFrame([(i, 1) for i, _ in earned] + [(8, None)], "id long, price int")
    sale = spark.createDataFrame([(i, n) for i, n in earned if n] + [(None, 3), (77, 3)], "product_id long, item_purchased int")
    got = sorted(product_abc_classes(sale, product).collect(), key=lambda r: r.rank)
    assert [(r.product_id, r.revenue, r.rank, r["class"]) for r in got] == [
        (5, 80, 1, "A"), (1, 10, 2, "B"), (2, 5, 3, "B"), (9, 5, 4, "C"), (3, 0, 5, "C"), (8, 0, 6, "C"), (4, -7, 7, "C")]
    assert [r.cumulative_share for r in got] == [0.8, 0.9, 0.95, 1.0, 1.0, 1.0, 1.0]
    unsold = product_abc_classes(sale.limit(0), product).collect()
    assert {(r.cumulative_share, r["class"]) for r in unsold} == {(None, "C")} and len(unsold) == 7
    assert product_abc_classes(sale, product.limit(0)).count() == 0

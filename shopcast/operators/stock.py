"""Stock reconciliation: units sold against units received.

Three definitions of "stock left" live side by side because they answer
different questions:

* :func:`stock_balance` -- units stocked in a month minus units sold in the
  same month, per product (the recommended figure);
* :func:`stock_left_by_lot` -- units sold in a month against each lot size
  received that month, the lot size being part of the key;
* :func:`stock_month_pairs` -- every sales month of a product against every
  stock month of it.

None of these carries stock into the next month and all may go negative.
Two accounts do carry it forward:

* :func:`stock_ledger` -- opening stock, units in, units out and closing stock
  per product and month;
* :func:`stock_ageing` -- what is left of each month's units when the oldest
  sell first.

Every report aggregates each fact table to (product, month) before any join, so the join
inputs are bounded by products x months whatever the number of sale lines or
lots, and a hot product is collapsed by the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.operators.sales import sum_over_products


def units_sold_by_month(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Units per (product_id, year, month) of purchase, over lines with a
    quantity and a product row with a price (once per such product row)."""
    r = sum_over_products(
        sale,
        product,
        qty="item_purchased",
        fact_keys={
            "product_id": F.col("product_id"),
            "year": F.year("purchase_date"),
            "month": F.month("purchase_date"),
        },
        product_keys=[],
        times_price=False,
        complete_only=True,
        out="sold",
    )
    return r.select("product_id", "year", "month", "sold")


def units_stocked_by_month(inventory: DataFrame, product: DataFrame) -> DataFrame:
    """Units received per (product_id, year, month) of production, over lots
    with a size and a known product (once per product row)."""
    lots = inventory.where(F.col("inventory").isNotNull())
    r = sum_over_products(
        lots,
        product,
        qty="inventory",
        fact_keys={
            "product_id": F.col("product_id"),
            "year": F.year("production_date"),
            "month": F.month("production_date"),
        },
        product_keys=[],
        times_price=False,
        complete_only=False,
        out="stocked",
    )
    return r.select("product_id", "year", "month", "stocked")


def stock_balance(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per (product, year, month) present in both: sold, stocked, stocked - sold."""
    sold = units_sold_by_month(sale, product)
    stocked = units_stocked_by_month(inventory, product)
    j = sold.join(stocked, ["product_id", "year", "month"])
    return j.select("product_id", "year", "month", "sold", "stocked", (F.col("stocked") - F.col("sold")).alias("stock_left"))


def stock_month_pairs(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every sales month of a product paired with every stock month of it.

    Both sides are already one row per (product, month), so a product yields
    at most (#sales months x #stock months) rows: the calendar, not the data
    volume, bounds each product's pairs.
    """
    sold = units_sold_by_month(sale, product)
    stocked = units_stocked_by_month(inventory, product).select("product_id", "stocked")
    j = sold.join(stocked, "product_id")
    return j.select("product_id", "year", "month", "sold", "stocked", (F.col("stocked") - F.col("sold")).alias("stock_left"))


def join_same_month(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sale x product x lot combinations with equal product and equal year and
    month of purchase and production, one row per combination.

    This is the row-level form of the three-way join; reports should use
    :func:`stock_left_by_lot`, which never materialises the combinations.
    """
    s = sale.select("product_id", "item_purchased", F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month"))
    i = inventory.select("product_id", "inventory", F.year("production_date").alias("year"), F.month("production_date").alias("month"))
    p = product.select(F.col("id").alias("product_id"), "brand_name", "product_name")
    return s.join(p, "product_id").join(i, ["product_id", "year", "month"])


def stock_left_by_lot(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold against each lot size of the same month, per product.

    Over every (sale, product row, lot) combination with equal product and
    equal purchase/production year and month, grouped by (year, month,
    product, brand, name, lot size): ``sold`` sums the quantity once per
    combination. That sum factorises: it equals the month's quantity total
    times the number of lots of that size times the number of product rows
    with that brand and name, so each side is counted on its own first and
    the combinations are never built. A group whose quantities are all NULL
    has ``sold`` NULL.
    """
    sold = (
        sale.where(F.col("purchase_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("purchase_date").alias("year"), F.month("purchase_date").alias("month"))
        .agg(F.sum(F.col("item_purchased").cast("long")).alias("qty"))
    )
    lots = (
        inventory.where(F.col("production_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("production_date").alias("year"), F.month("production_date").alias("month"), "inventory")
        .agg(F.count(F.lit(1)).alias("lot_rows"))
    )
    prods = (
        product.groupBy(F.col("id").alias("product_id"), "brand_name", "product_name")
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )
    j = sold.join(lots, ["product_id", "year", "month"]).join(prods, "product_id")
    sold_units = F.col("qty") * F.col("lot_rows") * F.col("product_rows")
    return j.select(
        "year",
        "month",
        "product_id",
        "brand_name",
        "product_name",
        sold_units.alias("sold"),
        "inventory",
        (F.col("inventory") - sold_units).alias("stock_left"),
    )


def monthly_moves(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """``stocked`` and ``sold`` per product and dated month that has either, 0
    where there is none. All months of a product share a partition, so what
    follows per product needs no further shuffle."""
    none = F.lit(0).cast("long")
    month = ["product_id", "year", "month"]
    units_in = units_stocked_by_month(inventory, product).select(*month, "stocked", none.alias("sold"))
    units_out = units_sold_by_month(sale, product).select(*month, none.alias("stocked"), "sold")
    moves = units_in.union(units_out).where(F.col("year").isNotNull()).repartition("product_id")
    return moves.groupBy(*month).agg(F.sum("stocked").alias("stocked"), F.sum("sold").alias("sold"))


def stock_ledger(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product and month: opening stock, units stocked and sold, closing stock.

    A month opens with what the product's previous month in the account closed
    with, its first with 0. Stock may go negative: sales can come before the
    lots that cover them.
    """
    so_far = Window.partitionBy("product_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("stocked") - F.col("sold")
    account = monthly_moves(sale, product, inventory).withColumn("closing", F.sum(change).over(so_far))
    opening = F.col("closing") - change
    return account.select("product_id", "year", "month", opening.alias("opening"), "stocked", "sold", "closing")


def stock_ageing(sale: DataFrame, product: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product and month with received units: how many of them remain when the oldest are sold first.

    Everything the product ever sold or wrote off (months with negative
    stock) uses up its units from the oldest month on. With ``before`` units
    received up to a month and ``taken`` in all, ``before - taken`` of the
    month's units are left, within 0 and what it received: a running sum
    settles all months at once.
    """
    received = F.greatest("stocked", F.lit(0))
    whole = Window.partitionBy("product_id")
    so_far = whole.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = F.sum(F.col("sold") + received - F.col("stocked")).over(whole)
    months = monthly_moves(sale, product, inventory).select(
        "product_id", "year", "month", received.alias("received"), (F.sum(received).over(so_far) - taken).alias("_left")
    )
    remaining = F.greatest(F.lit(0), F.least("received", "_left"))
    return months.where("received > 0").select("product_id", "year", "month", "received", remaining.alias("remaining"))


# Reference SQL (DuckDB) for the stock reports.

UNITS_SOLD_BY_MONTH_SQL = """
SELECT s.product_id, CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       CAST(SUM(s.item_purchased) AS BIGINT) AS sold
FROM sale s JOIN product p ON s.product_id = p.id
WHERE s.item_purchased IS NOT NULL AND p.price IS NOT NULL
GROUP BY 1, 2, 3
"""

UNITS_STOCKED_BY_MONTH_SQL = """
SELECT i.product_id, CAST(year(i.production_date) AS INTEGER) AS year,
       CAST(month(i.production_date) AS INTEGER) AS month, CAST(SUM(i.inventory) AS BIGINT) AS stocked
FROM inventory i JOIN product p ON i.product_id = p.id
WHERE i.inventory IS NOT NULL
GROUP BY 1, 2, 3
"""

STOCK_BALANCE_SQL = f"""
SELECT a.product_id, a.year, a.month, a.sold, b.stocked, b.stocked - a.sold AS stock_left
FROM ({UNITS_SOLD_BY_MONTH_SQL}) a JOIN ({UNITS_STOCKED_BY_MONTH_SQL}) b
  ON a.product_id = b.product_id AND a.year = b.year AND a.month = b.month
"""

STOCK_MONTH_PAIRS_SQL = f"""
SELECT a.product_id, a.year, a.month, a.sold, b.stocked, b.stocked - a.sold AS stock_left
FROM ({UNITS_SOLD_BY_MONTH_SQL}) a JOIN ({UNITS_STOCKED_BY_MONTH_SQL}) b ON a.product_id = b.product_id
"""

STOCK_LEFT_BY_LOT_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       p.id AS product_id, p.brand_name, p.product_name,
       CAST(SUM(s.item_purchased) AS BIGINT) AS sold, i.inventory,
       i.inventory - CAST(SUM(s.item_purchased) AS BIGINT) AS stock_left
FROM sale s JOIN product p ON s.product_id = p.id
JOIN inventory i ON i.product_id = p.id
  AND year(i.production_date) = year(s.purchase_date) AND month(i.production_date) = month(s.purchase_date)
GROUP BY 1, 2, 3, 4, 5, i.inventory
"""

STOCK_LEDGER_SQL = f"""
WITH months AS (
  SELECT product_id, year, month, coalesce(b.stocked, 0) AS stocked, coalesce(a.sold, 0) AS sold
  FROM ({UNITS_SOLD_BY_MONTH_SQL}) a FULL JOIN ({UNITS_STOCKED_BY_MONTH_SQL}) b USING (product_id, year, month)
  WHERE year IS NOT NULL),
closed AS (
  SELECT *, CAST((SELECT SUM(e.stocked - e.sold) FROM months e WHERE e.product_id = m.product_id
                  AND (e.year, e.month) <= (m.year, m.month)) AS BIGINT) AS closing
  FROM months m)
SELECT product_id, year, month,
       coalesce(lag(closing) OVER (PARTITION BY product_id ORDER BY year, month), 0) AS opening, stocked, sold, closing
FROM closed
"""

STOCK_AGEING_SQL = f"""
WITH lots AS (SELECT * FROM ({UNITS_STOCKED_BY_MONTH_SQL}) WHERE year IS NOT NULL),
outgoing AS (
  SELECT product_id, SUM(units) AS taken FROM (
    SELECT product_id, sold AS units FROM ({UNITS_SOLD_BY_MONTH_SQL}) WHERE year IS NOT NULL
    UNION ALL SELECT product_id, -stocked FROM lots WHERE stocked < 0)
  GROUP BY 1),
older AS (
  SELECT a.product_id, a.year, a.month, a.stocked AS received,
         (SELECT coalesce(SUM(b.stocked), 0) FROM lots b WHERE b.product_id = a.product_id AND b.stocked > 0
            AND (b.year, b.month) < (a.year, a.month)) AS before
  FROM lots a WHERE a.stocked > 0)
SELECT product_id, year, month, received,
       CAST(CASE WHEN coalesce(taken, 0) <= before THEN received
                 WHEN taken >= before + received THEN 0
                 ELSE before + received - taken END AS BIGINT) AS remaining
FROM older LEFT JOIN outgoing USING (product_id)
"""

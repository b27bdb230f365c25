"""Products classed by the share of revenue they bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.operators.sales import sum_over_products
from shopcast.session import materialize

WIDE = "decimal(30,0)"  # revenue summed over all products may pass 64 bits


def product_revenue(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue of each product id over all its sale lines; 0 for one that never sold."""
    sold = sum_over_products(sale, product, qty="item_purchased", fact_keys={"product_id": F.col("product_id")}, product_keys=[],
                             times_price=True, complete_only=False, out="revenue")
    ids = product.select(F.col("id").alias("product_id")).distinct()
    return ids.join(sold, "product_id", "left").select("product_id", F.coalesce("revenue", F.lit(0)).alias("revenue"))


def product_abc_classes(sale: DataFrame, product: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product's rank by revenue and its class: 'A' while the products ranked before it earned under ``a_percent``
    of the total, 'B' while they earned under ``b_percent``, then 'C'. Only revenue above 0 counts as earned, and a
    product that earned nothing is 'C'. Equal revenues rank by the smaller id.

    The ranking covers all products, but no task sorts them all. They are
    dealt into ranges of rank and written once; each range is numbered by
    itself and starts from the number and revenue of the ranges before it.
    """
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    earned = F.greatest(F.col("revenue"), F.lit(0)).cast(WIDE)
    ranges = product_revenue(sale, product).repartitionByRange(*order).select(
        "product_id", "revenue", earned.alias("earned"), F.spark_partition_id().alias("range")
    )
    ranges = materialize(ranges, "product_ranges")
    sums = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("earned").cast(WIDE).alias("sum"))
    # One row for each range, as many as the shuffle has partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = sums.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                         F.coalesce(F.sum("sum").over(before), F.lit(0)).cast(WIDE).alias("sum_before"),
                         F.sum("sum").over(all_ranges).cast(WIDE).alias("total"))
    in_range = Window.partitionBy("range").orderBy(*order)
    running = F.sum("earned").over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(WIDE)
    ranked = ranges.join(F.broadcast(starts), "range").select(
        "product_id", "revenue", "earned", "total", (F.row_number().over(in_range) + F.col("n_before")).alias("rank"),
        (F.col("sum_before") + running).cast(WIDE).alias("up_to"),
    )
    under = lambda percent: (F.col("up_to") - F.col("earned")) * 100 < F.col("total") * percent
    label = F.when(F.col("earned") == 0, "C").when(under(a_percent), "A").when(under(b_percent), "B").otherwise("C")
    share = F.when(F.col("total") > 0, F.col("up_to").cast("double") / F.col("total").cast("double"))
    return ranked.select("product_id", "revenue", "rank", share.alias("cumulative_share"), label.alias("class"))


# Reference SQL (DuckDB): one ranking over all products, from single sale lines.
PRODUCT_ABC_CLASSES_SQL = """
WITH lines AS (
  SELECT s.product_id, CAST(s.item_purchased AS BIGINT) * p.price AS amount FROM sale s JOIN product p ON p.id = s.product_id),
totals AS (
  SELECT i.id AS product_id, CAST(COALESCE(sum(l.amount), 0) AS BIGINT) AS revenue
  FROM (SELECT DISTINCT id FROM product) i LEFT JOIN lines l ON l.product_id = i.id GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(greatest(revenue, 0)) OVER w AS up_to, sum(greatest(revenue, 0)) OVER () AS total
  FROM totals WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, revenue, rank, CASE WHEN total > 0 THEN CAST(up_to AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN (up_to - revenue) * 100 < total * 80 THEN 'A'
            WHEN (up_to - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
"""

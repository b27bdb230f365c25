"""Checking the raw sale feed before it is loaded: which rows are current, complete and priced.

The feed repeats rows, sends new versions of a sale and refers to products by
an id that has versions of its own. Whole repeats are removed first, spread
over all columns, so an id with very many rows is no burden yet; what is
known of each id is then counted with partial sums and joined back, where
adaptive execution splits a skewed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.session import checked_broadcast

LOADED = "loaded"
NO_VERSION = -129  # below every TINYINT, so a missing version is the lowest


def current_prices(product: DataFrame) -> DataFrame:
    """(product_id, price) of each product's highest version; NULL where its rows there have no price or several."""
    version = F.coalesce(F.col("version").cast("int"), F.lit(NO_VERSION))
    one_price = (F.count("price") == F.count(F.lit(1))) & (F.min("price") == F.max("price"))
    prices = product.groupBy(F.col("id").alias("product_id"), version.alias("_version")).agg(F.when(one_price, F.min("price")).alias("price"))
    return prices.groupBy("product_id").agg(F.max_by("price", "_version").alias("price"))


def sale_status(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Each different sale row with its ``status``, and ``price`` and 64-bit ``amount`` where it can be loaded.

    ``status`` is the first that applies: 'superseded' (its id has a higher
    version), 'conflict' (another row has its id and version), 'incomplete'
    (no quantity, product or date), 'no_product', 'no_price' (the product's
    current version has none, or several), 'loaded'.
    """
    rows = sale.distinct()
    version = F.coalesce(F.col("version").cast("int"), F.lit(NO_VERSION))
    versions = rows.groupBy("id", version.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    latest = versions.groupBy("id").agg(F.max("_version").alias("_latest"), F.max_by("_n", "_version").alias("_alike"))
    prices = checked_broadcast(current_prices(product).withColumn("_known", F.lit(True)))
    joined = rows.join(latest, "id").join(prices, "product_id", "left")
    incomplete = F.col("item_purchased").isNull() | F.col("product_id").isNull() | F.col("purchase_date").isNull()
    status = (
        F.when(version < F.col("_latest"), "superseded")
        .when(F.col("_alike") > 1, "conflict")
        .when(incomplete, "incomplete")
        .when(F.col("_known").isNull(), "no_product")
        .when(F.col("price").isNull(), "no_price")
        .otherwise(LOADED)
    )
    price = F.when(F.col("status") == LOADED, F.col("price"))
    amount = F.col("item_purchased").cast("long") * price
    return joined.withColumn("status", status).select(*sale.columns, "status", price.alias("price"), amount.alias("amount"))


# Reference SQL (DuckDB) for the checked sale rows.

SALE_STATUS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM sale),
prices AS (
  SELECT id, CASE WHEN count(*) = count(price) AND min(price) = max(price) THEN min(price) END AS price
  FROM product p
  WHERE coalesce(version, -129) = (SELECT max(coalesce(version, -129)) FROM product q WHERE q.id = p.id)
  GROUP BY id),
checked AS (
  SELECT r.*, CASE
      WHEN EXISTS (SELECT 1 FROM rows o WHERE o.id = r.id AND coalesce(o.version, -129) > coalesce(r.version, -129)) THEN 'superseded'
      WHEN count(*) OVER (PARTITION BY r.id, r.version) > 1 THEN 'conflict'
      WHEN item_purchased IS NULL OR product_id IS NULL OR purchase_date IS NULL THEN 'incomplete'
      WHEN p.id IS NULL THEN 'no_product'
      WHEN p.price IS NULL THEN 'no_price'
      ELSE 'loaded' END AS status, p.price AS current_price
  FROM rows r LEFT JOIN prices p ON p.id = r.product_id)
SELECT id, version, brand_name, item_purchased, product_id, purchase_date, status,
       CASE WHEN status = 'loaded' THEN current_price END AS price,
       CASE WHEN status = 'loaded' THEN CAST(item_purchased AS BIGINT) * current_price END AS amount
FROM checked
"""

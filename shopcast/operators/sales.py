"""Revenue reports over sales joined to products.

A sale line's amount is ``item_purchased * price`` computed in 64 bits; it is
NULL when either factor is NULL. Every report joins a sale to *every* product
row with ``id = product_id``: orphans drop out and a re-versioned product id
counts the sale once per product row.

Join strategy. ``product`` is a dimension, ``sale`` the fact table. When the
product projection is proven small it is broadcast and the sale lines are
aggregated straight after the join, so the only shuffle carries partial sums.
When it is too large to broadcast, the sale lines are first summed per
``(product_id, report keys)`` -- the map-side combine collapses a hot product
to one row per task and key -- and only those sums are shuffled against the
product table. Both paths give the same rows.

``nulls='keep'`` (the default) keeps a group whose amounts are all NULL, with
revenue NULL; ``nulls='drop'`` counts only lines with a quantity and a price,
so such groups disappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.periods import with_period, with_text_period
from shopcast.session import checked_broadcast, fits_broadcast

PRODUCT_KEYS = ("brand_name", "product_name")


def join_product(fact: DataFrame, product: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner equi-join of a fact table (``product_id``) to product rows (``id``).

    ``broadcast=None`` broadcasts the product side only when its size is
    proven small; ``True`` insists on a broadcast and fails beyond that size, ``False`` a shuffle
    join (adaptive execution splits a skewed product id).
    """
    prod = product.withColumnRenamed("id", "product_id")
    if broadcast is None:
        prod = checked_broadcast(prod)
    elif broadcast:
        if not fits_broadcast(prod):
            raise ValueError("the product table is too large to broadcast; join it without broadcast=True")
        prod = F.broadcast(prod)
    return fact.join(prod, "product_id")


def join_product_broadcast(fact: DataFrame, product: DataFrame) -> DataFrame:
    """The rows of :func:`join_product` without shuffling the fact table."""
    return join_product(fact, product, broadcast=True)


def sale_lines(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Each sale joined to its product rows with the 64-bit line ``amount``.

    ``brand_name`` is the product's brand, ``sale_brand`` the brand typed on
    the sale.
    """
    s = sale.select(
        F.col("id").alias("sale_id"),
        "product_id",
        F.col("brand_name").alias("sale_brand"),
        "item_purchased",
        "purchase_date",
    )
    p = product.select("id", "brand_name", "product_name", "price")
    j = join_product(s, p)
    return j.select(
        "sale_id",
        "product_id",
        "brand_name",
        "sale_brand",
        "product_name",
        "item_purchased",
        "price",
        "purchase_date",
        (F.col("item_purchased").cast("long") * F.col("price").cast("long")).alias("amount"),
    )


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every one of ``cols`` is non-NULL."""
    return df.dropna(subset=cols)


def sum_over_products(
    fact: DataFrame,
    product: DataFrame,
    *,
    qty: str,
    fact_keys: dict[str, Column],
    product_keys: list[str],
    times_price: bool,
    complete_only: bool,
    out: str,
) -> DataFrame:
    """Sum a fact quantity (optionally times price) over fact x product rows.

    ``fact_keys`` are computed from the fact row; ``product_keys`` are product
    columns. ``product_id`` may appear in ``fact_keys``. With
    ``complete_only`` only rows with a non-NULL quantity and price count.
    """
    f = fact.select(
        "product_id",
        F.col(qty).cast("long").alias("_q"),
        *[c.alias(k) for k, c in fact_keys.items() if k != "product_id"],
    )
    p = product.select(F.col("id").alias("product_id"), F.col("price").cast("long").alias("_p"), *product_keys)
    if complete_only:
        f = f.where(F.col("_q").isNotNull())
        p = p.where(F.col("_p").isNotNull())
    if not times_price:
        p = p.drop("_p")
    keys = list(fact_keys) + [k for k in product_keys if k not in fact_keys]
    value = F.col("_q") * F.col("_p") if times_price else F.col("_q")
    if fits_broadcast(p):
        joined = f.join(F.broadcast(p), "product_id")
    else:
        pre_keys = ["product_id"] + [k for k in fact_keys if k != "product_id"]
        joined = f.groupBy(*pre_keys).agg(F.sum("_q").alias("_q")).join(p, "product_id")
    return joined.groupBy(*keys).agg(F.sum(value).alias(out))


def _period_keys(sale: DataFrame, month: bool) -> dict[str, Column]:
    keys = {"year": F.year("purchase_date")}
    if month:
        keys["month"] = F.month("purchase_date")
    return keys


def _revenue(sale, product, *, month: bool, product_keys: list[str], nulls: str, extra=None) -> DataFrame:
    if nulls not in ("keep", "drop"):
        raise ValueError("nulls must be 'keep' or 'drop'")
    keys = _period_keys(sale, month)
    keys.update(extra or {})
    return sum_over_products(
        sale,
        product,
        qty="item_purchased",
        fact_keys=keys,
        product_keys=product_keys,
        times_price=True,
        complete_only=nulls == "drop",
        out="revenue",
    )


def revenue_by_year(sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per calendar year of purchase: ``year, revenue``."""
    return _revenue(sale, product, month=False, product_keys=[], nulls=nulls).select("year", "revenue")


def revenue_by_month(sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per year and month: ``year, month, revenue``."""
    return _revenue(sale, product, month=True, product_keys=[], nulls=nulls).select("year", "month", "revenue")


def revenue_by_brand_year(sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per year and the product's brand (exact text, NULL a brand)."""
    r = _revenue(sale, product, month=False, product_keys=["brand_name"], nulls=nulls)
    return r.select("year", "brand_name", "revenue")


def revenue_by_brand_month(sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per year, month and the product's brand."""
    r = _revenue(sale, product, month=True, product_keys=["brand_name"], nulls=nulls)
    return r.select("year", "month", "brand_name", "revenue")


def revenue_by_product_month(sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per year, month, brand and product name; equal names merge."""
    r = _revenue(sale, product, month=True, product_keys=list(PRODUCT_KEYS), nulls=nulls)
    return r.select("year", "month", "brand_name", "product_name", "revenue")


def revenue_by_sale_brand(sale: DataFrame, product: DataFrame, brand_col: str = "brand", nulls: str = "keep") -> DataFrame:
    """Revenue per year and the brand carried on the sale row (``brand_col``)."""
    r = _revenue(sale, product, month=False, product_keys=[], nulls=nulls, extra={"brand": F.col(brand_col)})
    return r.select("year", "brand", "revenue")


def revenue_by_partition_brand(partitioned_sale: DataFrame, product: DataFrame, nulls: str = "keep") -> DataFrame:
    """Revenue per year and the ``brand`` partition column of a
    brand-partitioned sales table (the brand typed on the sale)."""
    return revenue_by_sale_brand(partitioned_sale, product, brand_col="brand", nulls=nulls)


def revenue_timeline(sale: DataFrame, product: DataFrame) -> DataFrame:
    """:func:`revenue_by_year` fully sorted by ascending year, NULL year first."""
    return revenue_by_year(sale, product).orderBy(F.col("year").asc_nulls_first())


def _group_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("year", "month", "brand_name", "product_name")]


def _ranked(groups: DataFrame, k: int, descending: bool) -> DataFrame:
    order = [F.col("revenue").desc() if descending else F.col("revenue").asc()] + _group_order()
    top = groups.orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit already brought together.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *groups.columns)


def top_sellers(sale: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """The k (year, month, brand, product) groups with the highest revenue.

    Only complete lines count. Ties break on the group keys, NULL first.
    """
    return _ranked(revenue_by_product_month(sale, product, nulls="drop"), k, descending=True)


def bottom_sellers(sale: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """The k groups with the lowest revenue; products that never sold are not groups."""
    return _ranked(revenue_by_product_month(sale, product, nulls="drop"), k, descending=False)


def revenue_by_text_month(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per text year and zero-padded text month, complete lines only."""
    periods = with_text_period(sale.select("product_id", "item_purchased", "purchase_date"), "purchase_date")
    r = sum_over_products(
        periods,
        product,
        qty="item_purchased",
        fact_keys={"year": F.col("year"), "month": F.col("month")},
        product_keys=[],
        times_price=True,
        complete_only=True,
        out="revenue",
    )
    return r.select("year", "month", "revenue")


def brand_month_revenue_grouped(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Complete-line revenue per (year, month, product brand), the key nested as ``group``."""
    r = revenue_by_brand_month(sale, product, nulls="drop")
    return r.select(F.struct("year", "month", "brand_name").alias("group"), "revenue")


# grouping_id() of (year, month, brand_name, product_name): a bit is set for
# each column that the grouping set leaves out, the first column highest.
_GRAINS = {7: "year", 3: "month", 5: "brand_year", 1: "brand_month", 0: "product_month"}


def sales_rollup_all_grains(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue at five grains in one result, tagged by ``grain``.

    The finest grain is aggregated once; the grouping sets then run over that
    small result, so the fact table is read and shuffled a single time.
    """
    fine = revenue_by_product_month(sale, product)
    sets = [
        ["year"],
        ["year", "month"],
        ["year", "brand_name"],
        ["year", "month", "brand_name"],
        ["year", "month", "brand_name", "product_name"],
    ]
    cols = ["year", "month", "brand_name", "product_name"]
    rolled = fine.groupingSets(sets, *cols).agg(F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid"))
    grain = F.lit(None).cast("string")
    for gid, name in _GRAINS.items():
        grain = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(grain)
    return rolled.select(grain.alias("grain"), *cols, "revenue")


def brand_attribution_gap(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Per (year, brand): revenue by the product's brand against revenue by
    the sale's own brand, only where the two differ.

    One aggregation gives revenue per (year, product brand, sale brand); each
    of its rows is then credited to both brands and summed once more, so no
    outer join between two reports is needed.
    """
    pairs = _revenue(
        sale, product, month=False, product_keys=["brand_name"], nulls="keep", extra={"sale_brand": F.col("brand_name")}
    )
    amount = F.coalesce(F.col("revenue"), F.lit(0))
    credited = pairs.select(
        "year",
        F.explode(
            F.array(
                F.struct(F.col("brand_name").alias("brand"), amount.alias("pb"), F.lit(0).cast("long").alias("sb")),
                F.struct(F.col("sale_brand").alias("brand"), F.lit(0).cast("long").alias("pb"), amount.alias("sb")),
            )
        ).alias("c"),
    ).select("year", "c.*")
    gap = credited.groupBy("year", "brand").agg(
        F.sum("pb").alias("product_brand_revenue"), F.sum("sb").alias("sale_brand_revenue")
    )
    return gap.where(F.col("product_brand_revenue") != F.col("sale_brand_revenue"))


def with_purchase_period(sale: DataFrame) -> DataFrame:
    """``sale`` with integer ``year`` and ``month`` of ``purchase_date``."""
    return with_period(sale, "purchase_date")


# Reference SQL (DuckDB, tables as views under their names) for the reports above.

REVENUE_BY_YEAR_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1
"""

REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1, 2
"""

REVENUE_BY_BRAND_YEAR_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, p.brand_name,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1, 2
"""

REVENUE_BY_BRAND_MONTH_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       p.brand_name, CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1, 2, 3
"""

REVENUE_BY_PRODUCT_MONTH_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       p.brand_name, p.product_name,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1, 2, 3, 4
"""

_COMPLETE_PRODUCT_MONTH_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
       p.brand_name, p.product_name,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
WHERE s.item_purchased IS NOT NULL AND p.price IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOP_SELLERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, year ASC NULLS FIRST, month ASC NULLS FIRST,
              brand_name ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({_COMPLETE_PRODUCT_MONTH_SQL}) g
QUALIFY rank <= 5
"""

BOTTOM_SELLERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue ASC, year ASC NULLS FIRST, month ASC NULLS FIRST,
              brand_name ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM ({_COMPLETE_PRODUCT_MONTH_SQL}) g
QUALIFY rank <= 5
"""

REVENUE_BY_TEXT_MONTH_SQL = """
SELECT substr(strftime(s.purchase_date, '%Y-%m-%d %H:%M:%S'), 1, 4) AS year,
       substr(strftime(s.purchase_date, '%Y-%m-%d %H:%M:%S'), 6, 2) AS month,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
WHERE s.item_purchased IS NOT NULL AND p.price IS NOT NULL
GROUP BY 1, 2
"""

BRAND_MONTH_REVENUE_GROUPED_SQL = """
SELECT {'year': CAST(year(s.purchase_date) AS INTEGER), 'month': CAST(month(s.purchase_date) AS INTEGER),
        'brand_name': p.brand_name} AS "group",
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
WHERE s.item_purchased IS NOT NULL AND p.price IS NOT NULL
GROUP BY 1
"""

SALES_ROLLUP_ALL_GRAINS_SQL = f"""
SELECT 'year' AS grain, year, NULL::INTEGER AS month, NULL::VARCHAR AS brand_name,
       NULL::VARCHAR AS product_name, revenue FROM ({REVENUE_BY_YEAR_SQL})
UNION ALL
SELECT 'month', year, month, NULL, NULL, revenue FROM ({REVENUE_BY_MONTH_SQL})
UNION ALL
SELECT 'brand_year', year, NULL, brand_name, NULL, revenue FROM ({REVENUE_BY_BRAND_YEAR_SQL})
UNION ALL
SELECT 'brand_month', year, month, brand_name, NULL, revenue FROM ({REVENUE_BY_BRAND_MONTH_SQL})
UNION ALL
SELECT 'product_month', year, month, brand_name, product_name, revenue FROM ({REVENUE_BY_PRODUCT_MONTH_SQL})
"""

BRAND_ATTRIBUTION_GAP_SQL = """
WITH lines AS (
  SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, p.brand_name AS pbrand, s.brand_name AS sbrand,
         CAST(s.item_purchased AS BIGINT) * p.price AS amount
  FROM sale s JOIN product p ON s.product_id = p.id
), credited AS (
  SELECT year, pbrand AS brand, COALESCE(amount, 0) AS pb, 0 AS sb FROM lines
  UNION ALL
  SELECT year, sbrand AS brand, 0 AS pb, COALESCE(amount, 0) AS sb FROM lines
)
SELECT year, brand, CAST(SUM(pb) AS BIGINT) AS product_brand_revenue,
       CAST(SUM(sb) AS BIGINT) AS sale_brand_revenue
FROM credited GROUP BY year, brand
HAVING SUM(pb) <> SUM(sb)
"""

SALE_LINES_SQL = """
SELECT s.id AS sale_id, s.product_id, p.brand_name, s.brand_name AS sale_brand, p.product_name,
       s.item_purchased, p.price, s.purchase_date,
       CAST(s.item_purchased AS BIGINT) * p.price AS amount
FROM sale s JOIN product p ON s.product_id = p.id
"""

REVENUE_TIMELINE_SQL = REVENUE_BY_YEAR_SQL + "ORDER BY year ASC NULLS FIRST\n"

BRAND_REVENUE_PARTITIONED_REFRESH_SQL = """
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, NULLIF(s.brand_name, '') AS brand,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
GROUP BY 1, 2
"""

BRAND_REVENUE_FOR_BRANDS_SQL = """
WITH chosen AS (
  SELECT 'Unbranded' AS brand
  UNION
  SELECT * FROM (SELECT DISTINCT brand_name FROM sale WHERE brand_name IS NOT NULL ORDER BY brand_name LIMIT 2)
)
SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, s.brand_name AS brand,
       CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
FROM sale s JOIN product p ON s.product_id = p.id
WHERE s.brand_name IN (SELECT brand FROM chosen)
GROUP BY 1, 2
"""


def brand_share_by_month(sale: DataFrame, product: DataFrame) -> DataFrame:
    """Per (year, month, product brand): complete-line revenue, its share of
    the month's revenue, and the change from the brand's previous month with
    sales.

    Both windows are bounded by dimensions: the share window holds one
    month's brands, the change window one brand's months.
    """
    r = revenue_by_brand_month(sale, product, nulls="drop").where(F.col("year").isNotNull())
    month = Window.partitionBy("year", "month")
    brand = Window.partitionBy("brand_name").orderBy("year", "month")
    previous = F.lag("revenue").over(brand)
    return r.select(
        "year",
        "month",
        "brand_name",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(month)).alias("share"),
        previous.alias("previous_revenue"),
        (F.col("revenue") - previous).alias("change"),
    )


BRAND_SHARE_BY_MONTH_SQL = """
WITH r AS (
  SELECT CAST(year(s.purchase_date) AS INTEGER) AS year, CAST(month(s.purchase_date) AS INTEGER) AS month,
         p.brand_name, CAST(SUM(CAST(s.item_purchased AS BIGINT) * p.price) AS BIGINT) AS revenue
  FROM sale s JOIN product p ON s.product_id = p.id
  WHERE s.item_purchased IS NOT NULL AND p.price IS NOT NULL AND s.purchase_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, month, brand_name, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY year, month) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / SUM(revenue) OVER (PARTITION BY year, month) END AS share,
       LAG(revenue) OVER (PARTITION BY brand_name ORDER BY year, month) AS previous_revenue,
       revenue - LAG(revenue) OVER (PARTITION BY brand_name ORDER BY year, month) AS change
FROM r
"""

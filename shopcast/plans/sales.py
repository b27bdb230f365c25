"""Sales and stock reports as jobs over a folder of parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns the report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import sales as S
from shopcast.operators import stock as K
from shopcast.operators.forecast import expected_units
from shopcast.operators.product_classes import product_abc_classes as classes_by_revenue
from shopcast.plans.warehouse import load_sales
from shopcast.session import materialize, work_folder
from shopcast.sources.tables import tables


def _sp(spark: SparkSession, folder: str):
    return tables(spark, folder, "sale", "product")


def _spi(spark: SparkSession, folder: str):
    return tables(spark, folder, "sale", "product", "inventory")


def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale joined to its product rows with the 64-bit line ``amount``."""
    return S.sale_lines(*_sp(spark, folder))


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar year of purchase: ``year, revenue``."""
    return S.revenue_by_year(*_sp(spark, folder))


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year and month: ``year, month, revenue``."""
    return S.revenue_by_month(*_sp(spark, folder))


def revenue_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year and the product's brand (exact text, NULL a brand)."""
    return S.revenue_by_brand_year(*_sp(spark, folder))


def revenue_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year, month and the product's brand."""
    return S.revenue_by_brand_month(*_sp(spark, folder))


def revenue_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year, month, brand and product name; equal names merge."""
    return S.revenue_by_product_month(*_sp(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five (year, month, brand, product) groups with the highest revenue."""
    return S.top_sellers(*_sp(spark, folder), k=5)


def bottom_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """The five groups with the lowest revenue; products that never sold are not groups."""
    return S.bottom_sellers(*_sp(spark, folder), k=5)


def revenue_by_text_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per text year and zero-padded text month, complete lines only."""
    return S.revenue_by_text_month(*_sp(spark, folder))


def brand_month_revenue_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """Complete-line revenue per (year, month, product brand), the key nested as ``group``."""
    return S.brand_month_revenue_grouped(*_sp(spark, folder))


def sales_rollup_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue at five grains in one result, tagged by ``grain``."""
    return S.sales_rollup_all_grains(*_sp(spark, folder))


def brand_attribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, brand): revenue by the product's brand against revenue by the sale's own brand, only where
    the two differ."""
    return S.brand_attribution_gap(*_sp(spark, folder))


def revenue_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`revenue_by_year` fully sorted by ascending year, NULL year first."""
    return S.revenue_timeline(*_sp(spark, folder))


def units_sold_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units per (product_id, year, month) of purchase, over lines with a quantity and a product row with a
    price (once per such product row)."""
    return K.units_sold_by_month(*_sp(spark, folder))


def units_stocked_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Units received per product and production month over lots of known products."""
    inventory, product = tables(spark, folder, "inventory", "product")
    return K.units_stocked_by_month(inventory, product)


def stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per (product, year, month) present in both: sold, stocked, stocked - sold."""
    return K.stock_balance(*_spi(spark, folder))


def stock_left_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold against each lot size of the same month, per product."""
    return K.stock_left_by_lot(*_spi(spark, folder))


def stock_month_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales month of a product paired with every stock month of it."""
    return K.stock_month_pairs(*_spi(spark, folder))


def stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly stock account per product, each month opening with the previous closing."""
    return K.stock_ledger(*_spi(spark, folder))


def stock_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """What is still unsold of each month's received units when the oldest stock sells first."""
    return K.stock_ageing(*_spi(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per product for the coming month, and for the past twelve beside what was sold."""
    return expected_units(materialize(K.units_sold_by_month(*_sp(spark, folder)), "units_sold"))


def sales_warehouse_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load sales into a clean table and a quarantine table under ``target``; returns the rows of both."""
    return load_sales(spark, *_sp(spark, folder), target or work_folder(spark, "sales_warehouse"))


def brand_revenue_partitioned_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite sales partitioned by the sale's brand and report revenue per
    (year, brand) from the partitioned table."""
    from shopcast.plans.warehouse import brand_revenue_partitioned_refresh as refresh

    sale, product = _sp(spark, folder)
    return refresh(spark, sale, product, target or work_folder(spark, "sale_by_brand"))


def brand_revenue_for_brands(spark: SparkSession, folder: str, brands, target: str | None = None) -> DataFrame:
    """Revenue per (year, brand) for chosen sale brands, reading only their partitions.

    ``target`` names an existing table of sales partitioned by brand; without it one is written first.
    """
    from shopcast.plans.warehouse import brand_revenue_for_brands as for_brands
    from shopcast.sources.partitioned import write_partitioned

    sale, product = _sp(spark, folder)
    if target is None:
        target = work_folder(spark, "sale_by_brand")
        write_partitioned(sale, target)
    return for_brands(spark, target, product, brands)


def unbranded_and_first_brands_revenue(spark: SparkSession, folder: str, first: int = 2) -> DataFrame:
    """Revenue per (year, brand) of 'Unbranded' sales beside the ``first`` brand names in text order."""
    names = _sp(spark, folder)[0].where("brand_name IS NOT NULL").select("brand_name").distinct().orderBy("brand_name").limit(first)
    return brand_revenue_for_brands(spark, folder, ["Unbranded", *(r.brand_name for r in names.collect())])


def brand_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per (year, month, product brand): complete-line revenue, its share of the month's revenue, and the
    change from the brand's previous month with sales."""
    return S.brand_share_by_month(*_sp(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's rank by revenue, and whether it is among the few that earn most."""
    return classes_by_revenue(*_sp(spark, folder))

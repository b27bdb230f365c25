"""Demand forecast: units each product is expected to sell in a month.

Most products sell nothing in most months and a few bulk orders dwarf all
other sales, so a mean, or the previous month, misses by more than a forecast
of zero does. The median of the last two years, months without sales
included, is the value with the least absolute error over them; rare bulk
orders don't move it, and steady sellers get their usual month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = 24  # months before the forecast one that it looks at
JUDGED = 12  # past months with a forecast, to compare it with what was sold


def expected_units(units: DataFrame, history: int = HISTORY, judged: int = JUDGED) -> DataFrame:
    """(product_id, year, month, forecast, actual) for the last ``judged`` months and the coming one.

    ``units`` holds (product_id, year, month, sold); rows without a date don't
    count and a month without a row sold 0. A month's forecast uses earlier
    months only, from the first month of the whole table on; it is never
    negative. ``actual`` is NULL for the coming month.

    Only the first and last month reach the driver. A product's history is
    one row of at most ``history + judged`` months, so no grid of products
    and months is built or shuffled.
    """
    month = F.col("year") * 12 + F.col("month") - 1
    dated = units.where(F.col("year").isNotNull()).select("product_id", month.alias("at"), "sold")
    first, last = dated.agg(F.min("at"), F.max("at")).first()
    if last is None:
        first = last = 0
    recent = F.struct("at", "sold")
    sold = dated.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("at") > last - judged - history, recent))).alias("sold")
    )
    each = sold.select("product_id", "sold", F.explode(F.sequence(F.lit(last - judged + 1), F.lit(last + 1))).alias("at"))
    start = F.greatest(F.col("at") - history, F.lit(first))
    months = F.when(start < F.col("at"), F.sequence(start, F.col("at") - 1))
    in_order = F.array_sort(F.transform(months, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0))))
    n = F.size("in_order")
    middle = (F.get("in_order", F.floor((n - 1) / 2).cast("int")) + F.get("in_order", F.floor(n / 2).cast("int"))) / 2
    actual = F.when(F.col("at") <= last, F.coalesce(F.try_element_at("sold", F.col("at")), F.lit(0)))
    return each.withColumn("in_order", in_order).select(
        "product_id",
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        F.greatest(F.coalesce(middle, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
        actual.alias("actual"),
    )

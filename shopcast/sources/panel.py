"""The state-by-year panel behind the motion chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_series(df: DataFrame, id_col: str = "state", time_col: str = "year",
                 measures=("order_quantity", "profit", "sale")) -> DataFrame:
    """Typed series: ``id`` and ``state`` (the id text), integer ``year`` when
    its text is a whole number ('2013.0' gives 2013, else NULL) and double
    measures (empty, 'n/a', thousands separators and other text give NULL)."""
    number = lambda name: F.when(F.trim(name).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.col(name).try_cast("double"))
    year = number(time_col)
    whole = F.when(year == F.floor(year), year.try_cast("int"))
    return df.select(
        F.col(id_col).alias("id"),
        F.col(id_col).alias("state"),
        whole.alias("year"),
        *[number(m).alias(m) for m in measures],
    )


def panel_key_repeats(series: DataFrame) -> DataFrame:
    """(id, year) pairs that occur more than once, with their count."""
    return series.groupBy("id", "year").count().where(F.col("count") > 1)

"""Calendar periods of a purchase or production time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _as_timestamp(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, StringType):
        return F.to_timestamp_ntz(c)
    return c


def with_period(df: DataFrame, col: str) -> DataFrame:
    """Add integer ``year`` and ``month`` of a wall-clock time (text is parsed first).

    A NULL time gives NULL year and month.
    """
    ts = _as_timestamp(df, col)
    return df.withColumns({"year": F.year(ts), "month": F.month(ts)})


def with_text_period(df: DataFrame, col: str) -> DataFrame:
    """Add text ``year`` ('2013') and zero-padded ``month`` ('03') cut from the
    time written as 'yyyy-MM-dd HH:mm:ss'."""
    text = F.date_format(_as_timestamp(df, col), "yyyy-MM-dd HH:mm:ss")
    return df.withColumns({"year": F.substring(text, 1, 4), "month": F.substring(text, 6, 2)})


def epoch_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))

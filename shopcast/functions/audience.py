"""Audience and map-legend expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels and their inclusive lower bounds, as the dashboard names them.
AGE_BANDS = (("grp_10_30", 0), ("grp_31_50", 31), ("grp_51_above", 51))

# The eight audience counters of a delivery report: output column, the hit
# column it reads, and the exact value it counts.
AUDIENCE_COUNTERS = (
    ("male", "gender", "Male"),
    ("female", "gender", "Female"),
    ("age_10_30", "age_band", "grp_10_30"),
    ("age_31_50", "age_band", "grp_31_50"),
    ("age_51_above", "age_band", "grp_51_above"),
    ("business", "segment", "Business"),
    ("politics", "segment", "Politics"),
    ("news", "segment", "News"),
)

# Served-count class limits of the map legend: a region's class is how many of
# these its served count strictly exceeds.
DENSITY_BREAKS = (10, 20, 50, 100, 200, 500, 1000)

_LEADING = r"^\s*(-?\d+)"


def _leading_text(col: Column) -> tuple[Column, Column]:
    """(is negative, digit text) of the leading integer; digits '' when none."""
    m = F.regexp_extract(col, _LEADING, 1)
    negative = F.startswith(m, F.lit("-"))
    digits = F.when(negative, F.substring(m, 2, 1 << 30)).otherwise(m)
    return negative, digits


def leading_int(col: Column, default: int | None = None) -> Column:
    """The leading integer of free text: optional spaces, one optional minus
    sign, then digits up to the first non-digit ('40.5' -> 40, '27x' -> 27).

    Text without one gives ``default``. Values beyond 64 bits give NULL.
    """
    negative, digits = _leading_text(col)
    magnitude = digits.try_cast("long")
    value = F.when(digits != "", F.when(negative, -magnitude).otherwise(magnitude))
    return value if default is None else F.coalesce(value, F.lit(default))


def age_band(col: Column) -> Column:
    """'grp_10_30' for 0-30, 'grp_31_50' for 31-50, 'grp_51_above' for 51 and
    up, of the leading integer; '' for negative, NULL or no integer.

    The band is decided on the digit text (one regular expression per row),
    so arbitrarily long numbers band correctly: a minus sign before non-zero
    digits is negative, more than two significant digits is at least 100.
    """
    negative, digits = _leading_text(col)
    significant = F.ltrim(digits, F.lit("0"))
    small = F.when(significant == "", F.lit(0)).otherwise(significant.try_cast("int"))
    return (
        F.when(col.isNull() | (digits == ""), F.lit(""))
        .when(negative & (significant != ""), F.lit(""))
        .when(F.length(significant) > 2, F.lit("grp_51_above"))
        .when(small >= 51, F.lit("grp_51_above"))
        .when(small >= 31, F.lit("grp_31_50"))
        .otherwise(F.lit("grp_10_30"))
    )


def density_class(col: Column, breaks=DENSITY_BREAKS) -> Column:
    """How many of ``breaks`` the count strictly exceeds; NULL counts as class 0."""
    c = F.coalesce(col, F.lit(0))
    total = F.lit(0)
    for b in breaks:
        total = total + F.when(c > b, 1).otherwise(0)
    return total.cast("int")


def audience_sums(weight: Column) -> list[Column]:
    """``sum(weight)`` of the rows matching each audience counter, 0 if none."""
    return [F.sum(F.when(F.col(src) == val, weight).otherwise(F.lit(0))).alias(name) for name, src, val in AUDIENCE_COUNTERS]

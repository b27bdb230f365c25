"""Composite keys emitted as one nested value, and spread back into columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_keys(df: DataFrame, keys: list[str], name: str = "group") -> DataFrame:
    """Replace ``keys`` by one struct column ``name`` holding them."""
    rest = [c for c in df.columns if c not in keys]
    return df.select(F.struct(*keys).alias(name), *rest)


def flatten_keys(df: DataFrame, name: str = "group") -> DataFrame:
    """Spread struct column ``name`` back into top-level columns."""
    rest = [c for c in df.columns if c != name]
    return df.select(f"{name}.*", *rest)

"""Picking the rows of a large table whose ids are in a smaller one, without shuffling the others.

A bit for each hashed id says which rows may be meant. The bits are few enough to broadcast whatever the number of ids;
with very many ids more rows are let through. Only rows let through meet the ids in a join, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64  # for each id, so that one row in 64 is let through in vain
MOST_BITS = 1 << 28  # 32 MB
PAGE = 32768  # bits in a row of the broadcast table


def told_apart(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """(rows whose id may be in ``ids``, rows whose id certainly isn't). ``ids`` is read twice."""
    bits = min(MOST_BITS, 1 << (BITS * max(ids.count(), PAGE // BITS) - 1).bit_length())

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    def page(column: Column) -> Column:
        return F.floor(place(column) / PAGE)

    held = ids.groupBy(page(F.col(id_col)).alias("_page")).agg(F.bitmap_construct_agg(place(F.col(id_col)) % PAGE).alias("_bits"))
    here = rows[id_col]
    at = place(here) % PAGE
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    met = rows.join(F.broadcast(held), page(here) == F.col("_page"), "left")  # MOST_BITS at most
    may = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return met.filter(may).drop("_page", "_bits"), met.filter(~may).drop("_page", "_bits")


def without(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id isn't in ``ids``; a missing id is an id like any other."""
    some, others = told_apart(rows, ids, id_col)
    gone = ids.select(F.col(id_col).alias("_gone"))
    return others.union(some.join(gone, some[id_col].eqNullSafe(gone["_gone"]), "left_anti"))

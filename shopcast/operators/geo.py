"""Locating impressions: IPv4 range lookup, region names and the unlocated filter.

The address lookup is a range join (address between block start and end).
A bare ``between`` condition plans as a nested loop, so each block is listed
once per address prefix ("bucket") it spans and the join becomes an equi-join
on the bucket with the range as a residual condition. Blocks never overlap,
so an address matches at most one block. The block table is broadcast only
when it is proven small; otherwise both sides shuffle on the bucket.

In that shuffle a bucket with very many rows is split: its rows are dealt out
over several pieces and its blocks stand in each of them. Malformed addresses
match no block, so they stay spread as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.ipv4 import ipv4_to_long
from shopcast.session import checked_broadcast, fits_broadcast

BLOCK_COLUMNS = ("region_code", "city", "lat", "lon")
BUSY = 500_000  # rows of a bucket in one piece


def block_buckets(ip_blocks: DataFrame, bucket_bits: int = 16, columns=BLOCK_COLUMNS) -> DataFrame:
    """One row per (block, address prefix of ``32 - bucket_bits`` bits it spans)."""
    return ip_blocks.select(
        F.explode(F.sequence(F.shiftright("ip_start", bucket_bits), F.shiftright("ip_end", bucket_bits))).alias("_bucket"),
        F.col("ip_start").alias("_ip_start"),
        F.col("ip_end").alias("_ip_end"),
        *columns,
    )


def split_busy(rows: DataFrame, blocks: DataFrame, busy: int = BUSY) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_piece``: buckets with more than ``busy`` rows are cut into as many pieces as they need.

    A row's piece follows from its address and its input partition. So one
    address with very many rows is split as well, and a task that runs again
    deals its rows out the same way.
    """
    counts = rows.where("_ip >= 0").groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy)
    found = counts.select("_bucket", F.ceil(F.col("_n") / busy).cast("int").alias("_pieces")).collect()  # a row for each address prefix at most
    if found:
        pieces = F.broadcast(rows.sparkSession.createDataFrame(found, "_bucket long, _pieces int"))
        with_pieces = lambda df: df.join(pieces, "_bucket", "left")
    else:
        with_pieces = lambda df: df.withColumn("_pieces", F.lit(1))
    n = F.coalesce("_pieces", F.lit(1))
    rows = with_pieces(rows.withColumn("_part", F.spark_partition_id()))
    spread = rows.withColumn("_piece", F.pmod(F.xxhash64("_ip") + F.col("_part"), n).cast("int"))
    spread = spread.withColumn("_bucket", F.when(F.col("_ip") < 0, -1 - F.col("_part").cast("long")).otherwise(F.col("_bucket")))
    held = with_pieces(blocks).withColumn("_piece", F.explode(F.sequence(F.lit(0), n - 1)))
    return spread.drop("_part", "_pieces"), held.drop("_pieces")


def geolocate(
    df: DataFrame,
    ip_blocks: DataFrame,
    ip_col: str = "ip",
    how: str = "inner",
    bucket_bits: int = 16,
    block_start: str | None = None,
    columns=BLOCK_COLUMNS,
    broadcast: bool | None = None,
    busy: int = BUSY,
) -> DataFrame:
    """Add ``region_code, city, lat, lon`` of the block holding each address.

    ``how='inner'`` keeps only addresses inside a block; ``'left'`` keeps all
    rows, with NULL block columns for malformed or uncovered addresses.
    ``block_start`` names an extra output column holding the matched block's
    first address (NULL when none matched). ``columns`` are the block
    columns carried to the output. ``broadcast=None`` broadcasts the blocks
    only when their size is proven small; True or False decides it. Without
    a broadcast, buckets with more than ``busy`` rows are split.
    """
    # A malformed address becomes -1 (bucket -1), which no block holds. The
    # join columns are then never NULL, so the optimizer infers no null filter
    # and does not push a second copy of the parse below the aggregation.
    rows = df.withColumn("_ip", F.coalesce(ipv4_to_long(F.col(ip_col)), F.lit(-1).cast("long"))).withColumn(
        "_bucket", F.shiftright("_ip", bucket_bits)
    )
    blocks = block_buckets(ip_blocks, bucket_bits, columns)
    cond = (F.col("r._bucket") == F.col("b._bucket")) & F.col("r._ip").between(F.col("b._ip_start"), F.col("b._ip_end"))
    if broadcast or broadcast is None and fits_broadcast(blocks):
        blocks = F.broadcast(blocks)
    elif not df.isStreaming:
        rows, blocks = split_busy(rows, blocks, busy)
        cond &= F.col("r._piece") == F.col("b._piece")
    joined = rows.alias("r").join(blocks.alias("b"), cond, how)
    extra = [F.col("b._ip_start").alias(block_start)] if block_start else []
    return joined.select(*[F.col(f"r.`{c}`") for c in df.columns], *[F.col(f"b.{c}") for c in columns], *extra)


def name_regions(df: DataFrame, region_names: DataFrame) -> DataFrame:
    """Add ``state``: the name region_names gives the row's ``region_code``
    (exactly as stored); unknown codes give NULL."""
    names = checked_broadcast(region_names.select("region_code", F.col("state_name").alias("state")))
    return df.join(names, "region_code", "left")


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Drop rows without a state (NULL or empty) or without a latitude.
    Latitude 0 is a real place and stays."""
    return df.where(F.col("state").isNotNull() & (F.col("state") != "") & F.col("lat").isNotNull())


def placeable_blocks(ip_blocks: DataFrame, region_names: DataFrame) -> DataFrame:
    """Blocks whose region has a non-empty state name and whose latitude is
    known, with that ``state``: the only blocks an impression can be placed in."""
    names = region_names.select("region_code", F.col("state_name").alias("state"))
    return drop_unlocated(ip_blocks.join(names, "region_code"))


def locate(df: DataFrame, ip_blocks: DataFrame, region_names: DataFrame, ip_col: str = "ip",
           broadcast: bool | None = None) -> DataFrame:
    """Add ``region_code, city, lat, lon, state`` and drop rows that cannot be
    placed (no block, no state name, or no latitude).

    Region names are joined to the blocks and unplaceable blocks dropped on
    the dimension side, so the fact rows need a single range join.
    """
    blocks = placeable_blocks(ip_blocks, region_names)
    return geolocate(df, blocks, ip_col, columns=BLOCK_COLUMNS + ("state",), broadcast=broadcast)


def extent(points: DataFrame, key: str = "state", pad: float = 0.8) -> DataFrame:
    """Bounding box of ``lat``/``lon`` points per ``key``, widened on each side
    by ``pad`` times its span."""
    box = points.groupBy(key).agg(
        F.min("lat").alias("_s"), F.max("lat").alias("_n"), F.min("lon").alias("_w"), F.max("lon").alias("_e")
    )
    lat_span = F.col("_n") - F.col("_s")
    lon_span = F.col("_e") - F.col("_w")
    return box.select(
        key,
        (F.col("_s") - pad * lat_span).alias("south"),
        (F.col("_w") - pad * lon_span).alias("west"),
        (F.col("_n") + pad * lat_span).alias("north"),
        (F.col("_e") + pad * lon_span).alias("east"),
    )

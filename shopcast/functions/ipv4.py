"""IPv4 address text to its unsigned 32-bit number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "0123456789"


def ipv4_to_long(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for well-formed IPv4 text, else NULL.

    Well formed means exactly four dot-separated decimal numbers of one to
    three digits, each at most 255, and nothing else: three-part,
    out-of-range, padded, IPv6 and NULL addresses give NULL.

    The four parts are cut with ``substring_index`` and tested character by
    character: no regular expression, and all of it runs in generated code.
    """
    parts = [
        F.substring_index(ip, ".", 1),
        F.substring_index(F.substring_index(ip, ".", 2), ".", -1),
        F.substring_index(F.substring_index(ip, ".", 3), ".", -1),
        F.substring_index(ip, ".", -1),
    ]
    valid = (F.length(ip) - F.length(F.replace(ip, F.lit("."), F.lit(""))) == 3)
    number = F.lit(0).cast("long")
    for p in parts:
        valid = valid & (F.length(p) >= 1) & (F.length(p) <= 3) & (F.translate(p, DIGITS, "") == "")
        valid = valid & (p.try_cast("int") <= 255)
        number = number * 256 + p.try_cast("long")
    return F.when(valid, number)


def ipv4_text_order(ip: Column) -> Column:
    """A 64-bit integer that sorts like the IPv4 text itself (binary order).

    Valid IPv4 text has at most 15 characters from '.0123456789'. Each becomes
    one hex digit in the same order ('.' -> 1, '0' -> 2, ..., '9' -> B), the
    text is right-padded with hex 0 (so a prefix sorts first), and the 15
    digits are read as one number. Minimum-by-address aggregates can then
    use a fixed-width key and stay hash-based.
    """
    hexed = F.rpad(F.translate(ip, ".0123456789", "123456789AB"), 15, "0")
    return F.conv(hexed, 16, 10).cast("long")

"""IPv4 address validation and integer conversion for DataFrames and SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_IPV4_ADDRESS = 2**32 - 1
BLOCK_BITS = 16

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Anchored with \z, because $ would also accept a trailing line break.
_IPV4 = rf"\A{_OCTET}[.]{_OCTET}[.]{_OCTET}[.]{_OCTET}\z"


def is_ipv4(address: Column) -> Column:
    """Check for a dotted-quad address with octets 0-255 and no leading zeros or whitespace."""
    return address.rlike(_IPV4)


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to a long, returning null for invalid input."""
    # ``substring_index`` works on the bytes in place, which is much faster than ``split``.
    high_octets = F.substring_index(address, ".", 2)
    low_octets = F.substring_index(address, ".", -2)
    first, second, third, fourth = (
        F.substring_index(octets, ".", index).cast("long")
        for octets, index in (
            (address, 1),
            (high_octets, -1),
            (low_octets, 1),
            (address, -1),
        )
    )
    return F.when(
        is_ipv4(address), first * 16777216 + second * 65536 + third * 256 + fourth
    )


def long_to_ipv4(ip_int: Column) -> Column:
    """Convert a long to its canonical dotted-quad IPv4 address."""
    octets = (
        F.shiftright(ip_int, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return F.when(ip_int.isNotNull(), F.concat_ws(".", *octets))


def ip_block_key(ip_int: Column) -> Column:
    """Return the key of the /16 block (65,536 addresses) that contains an integer address."""
    return F.shiftright(ip_int, BLOCK_BITS)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``ip_to_int(address)`` and ``ip_join_key(address)`` for use in SQL.

    They are SQL functions, so the optimizer inlines them and no Python runs per row.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ip_to_int(address STRING) RETURNS BIGINT
        RETURN CASE WHEN address RLIKE r'{_IPV4}' THEN
            bigint(split_part(address, '.', 1)) * 16777216
            + bigint(split_part(address, '.', 2)) * 65536
            + bigint(split_part(address, '.', 3)) * 256
            + bigint(split_part(address, '.', 4))
        END
    """)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ip_join_key(address STRING) RETURNS BIGINT
        RETURN shiftright(ip_to_int(address), {BLOCK_BITS})
    """)

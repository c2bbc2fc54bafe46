"""Column expressions that read fixed-layout binary fields on the JVM side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_at(col: str | Column, offset: int) -> Column:
    """Unsigned byte at 0-based ``offset`` of a binary column (null past the end)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.hex(F.substring(c, offset + 1, 1)), 16, 10).cast("long")


def le_uint(col: str | Column, offset: int, width: int) -> Column:
    """Little-endian unsigned integer of ``width`` bytes starting at ``offset``."""
    value = F.lit(0).cast("long")
    for i in range(width):
        value = value + byte_at(col, offset + i) * F.lit(1 << (8 * i)).cast("long")
    return value


def starts_with_bytes(col: str | Column, offset: int, magic: bytes) -> Column:
    """True when the bytes at ``offset`` equal ``magic``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hex(F.substring(c, offset + 1, len(magic))) == F.lit(magic.hex().upper())

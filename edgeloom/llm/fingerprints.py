"""64-bit SimHash fingerprints as plain aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bit b and bit b + 32 of a hash are counted side by side in one long.
_PAIR = 0x0000000100000001
_LOW = 0xFFFFFFFF


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def simhash(rows: DataFrame, keys: list[str], hash_col: str) -> DataFrame:
    """One fingerprint per distinct ``keys``: a bit is set if it is set in over half of the hashes.

    Map-side partial sums keep the shuffle at one row per key and task. Up to 2^32 hashes a key.
    """
    h = F.col(hash_col)
    sums = [F.sum(F.shiftrightunsigned(h, b).bitwiseAND(F.lit(_PAIR))).alias(f"_b{b}") for b in range(32)]
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_hashes"), *sums)

    def bit(b: int) -> Column:
        lane = F.col(f"_b{b % 32}")
        ones = F.shiftrightunsigned(lane, 32) if b >= 32 else lane.bitwiseAND(F.lit(_LOW))
        return F.when(ones * 2 > F.col("_hashes"), F.lit(_signed(1 << b))).otherwise(F.lit(0).cast("long"))

    # Four short expressions instead of one of 64 terms keep the generated code compilable.
    parts = counted.select(*keys, *[reduce(Column.bitwiseOR, [bit(b) for b in range(q, q + 16)]).alias(f"_q{q}")
                                    for q in (0, 16, 32, 48)])
    return parts.select(*keys, reduce(Column.bitwiseOR, [F.col(f"_q{q}") for q in (0, 16, 32, 48)]).alias("fingerprint"))


def flips(bits: int, at_most: int, shift: int = 0) -> list[int]:
    """All masks that flip up to ``at_most`` of ``bits`` bits, as signed longs."""
    found = {0}
    for _ in range(at_most):
        found |= {m ^ (1 << b) for m in found for b in range(bits)}
    return sorted(_signed(m << shift) for m in found if bin(m).count("1") <= at_most)


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))

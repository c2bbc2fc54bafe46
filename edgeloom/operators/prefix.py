"""Running (prefix) aggregates that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(..)`` sends every row of a key to one
task, so a device holding a third of the fleet's rows would run in one task.
These helpers cut each key's ordered rows into chunks, aggregate every chunk
on its own, carry the totals of earlier chunks forward on the small chunk
summary, and finish with a window that is partitioned by (key, chunk).  The
result equals the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk when chunking by a dense row counter such as ``seq``.
SEQ_CHUNK = 1 << 16
# Milliseconds per chunk when chunking by device time (one hour: 18,000 rows at 5 per second).
TIME_CHUNK_MS = 3_600_000


def _keyed_window(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      chunk: Column, value: Column, out: str, how: str = "max",
                      inclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``how`` ('max' or 'sum') of ``value`` per ``keys``.

    Rows are ordered by ``order``; ``chunk`` must be non-decreasing in that order
    (for example ``seq div 65536``).  With ``inclusive`` the current row counts.
    Running max is null before the first non-null value; running sum starts at 0.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    keys = list(keys)
    work = df.withColumn("_ck", chunk).withColumn("_cv", value)
    summary = work.groupBy(*keys, "_ck").agg(agg("_cv").alias("_csum"))
    carry_w = _keyed_window(keys).orderBy("_ck").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_ck", agg("_csum").over(carry_w).alias("_carry"))
    end = 0 if inclusive else -1
    local_w = (Window.partitionBy(*keys, "_ck").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    work = work.withColumn("_local", agg("_cv").over(local_w))
    work = work.join(carry, [*keys, "_ck"], "left")
    if how == "max":
        combined = F.greatest("_local", "_carry")
    else:
        combined = F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return work.withColumn(out, combined).drop("_ck", "_cv", "_local", "_carry")


def running_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its key, in ``order``."""
    numbered = running_aggregate(df, keys, order, chunk, F.lit(1).cast("long"), out,
                                 how="sum", inclusive=False)
    return numbered

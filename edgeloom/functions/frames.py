"""Batches of rows in pieces, for Python passes whose results are larger than their input."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd


def small_frames(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``, so that a pass holds the results of a few rows at a time."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.iloc[first:first + rows]

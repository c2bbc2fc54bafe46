"""Words and word shingles as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)  # the quick way is right for pure ASCII
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_list(text: Column) -> Column:
    """The words of a text between ASCII white space; null gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def shingle_starts(words: Column, length: int) -> Column:
    """Every position at which a shingle starts; a text with fewer words has the one start 0."""
    return F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0)))


def shingle_hash(words: Column, start: Column, length: int) -> Column:
    """XXH64 (seed 42) of the ``length`` words from ``start``, joined by spaces."""
    return F.xxhash64(F.concat_ws(" ", *[F.get(words, start + i) for i in range(length)]))

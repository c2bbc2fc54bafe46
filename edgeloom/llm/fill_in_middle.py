"""Rearranging documents so that a model learns to fill in a missing middle part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
_SPACE = "[\\x20\\x09-\\x0D]+"
_WORD = "[^\\x20\\x09-\\x0D]+"


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def units(texts: pa.Array) -> pa.Array:
    """Each text as the list of its words, every one with the white space before it; trailing white space is a unit too."""
    words, spaces = pc.split_pattern_regex(texts, _SPACE), pc.split_pattern_regex(texts, _WORD)
    # White space at either end leaves an empty word there. Without those, a text has one gap more than it has words.
    flat = words.flatten()
    kept = pc.not_equal(flat, "")
    of_word = pc.filter(pc.list_parent_indices(words), kept).to_numpy()
    n_words = np.bincount(of_word, minlength=len(texts))
    gaps, last = spaces.flatten(), np.cumsum(n_words + 1) - 1
    trailing = np.zeros(len(gaps), bool)
    trailing[last] = True
    slots = np.full(len(gaps), -1)
    slots[~trailing] = np.arange(len(of_word))
    joined = pc.binary_join_element_wise(gaps, pc.fill_null(pc.take(pc.filter(flat, kept), pa.array(slots, mask=trailing)), ""), "")
    whole = ~trailing
    whole[last] = pc.not_equal(pc.take(gaps, pa.array(last)), "").to_numpy(zero_copy_only=False)
    return _lists(n_words + whole[last], pc.filter(joined, pa.array(whole)))


def rearranged(texts: pa.Array, cuts: list[np.ndarray], wanted: np.ndarray, suffix_first: np.ndarray, markers: tuple[str, str, str]) -> dict[str, pa.Array]:
    """``n, form, output, prefix_chars, middle_chars`` of each text, given two random numbers to cut it by and its form."""
    lists = units(texts)
    n = pc.list_value_length(lists).to_numpy()
    places = [cut % (n + 1) for cut in cuts]
    first, second = np.minimum(*places), np.maximum(*places)
    parent, flat = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    ordinal = np.arange(len(flat)) - (np.cumsum(n) - n)[parent]
    role = (ordinal >= first[parent]).astype(np.int8) + (ordinal >= second[parent])
    prefix, middle, suffix = (pc.binary_join(_lists(size, pc.filter(flat, pa.array(role == part))), "")
                              for part, size in enumerate([first, second - first, n - second]))
    p, s, m = markers
    plain = pa.array(~wanted | (n == 0))
    for marker in markers:
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    suffix_first = pa.array(suffix_first)
    return {
        "n": pa.array(n, pa.int64()),
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "output": pc.if_else(plain, texts, pc.if_else(
            suffix_first, pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, ""))),
        "prefix_chars": pc.if_else(plain, None, pc.utf8_length(prefix).cast(pa.int64())),
        "middle_chars": pc.if_else(plain, None, pc.utf8_length(middle).cast(pa.int64())),
    }


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``doc_id, n, form, output, prefix_chars, middle_chars`` of every row of ``docs`` (``doc_id, text``).

    A text is cut at two of its ``n`` word boundaries into prefix, middle and suffix, and the middle is moved to the end:
    form ``psm`` puts the prefix first, ``spm`` the suffix. A marker (for prefix, suffix and middle) precedes each part.
    ``percent`` of the documents are rearranged, of those ``suffix_first_percent`` as ``spm``; the others stay ``plain``,
    as do empty texts and those that hold a marker. A null text is empty. Cuts and form depend on the seed and doc_id
    alone: rows that repeat an id are cut by the same numbers, and so are all rows without one. Other columns are not kept.
    """
    if len(set(markers)) < 3 or any(a.endswith(b[:k]) for a in markers for b in markers for k in range(1, len(b) + (a != b))):
        raise ValueError("a marker must differ from the others and overlap neither them nor itself")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, form, order = (batch.column(f"draw{i}").to_numpy() for i in range(4))
            columns = rearranged(batch.column("text"), [a, b], form % 100 < percent, order % 100 < suffix_first_percent, markers)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws).mapInArrow(
        build, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, output string, prefix_chars long, middle_chars long")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form alone."""
    pattern = "|".join(f"\\Q{m}\\E" for m in markers)
    parts = F.split(output, pattern)  # nothing precedes the first marker
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged, with checksums of the output and of the text restored from it."""
    done = fill_in_middle(read_table(spark, data_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

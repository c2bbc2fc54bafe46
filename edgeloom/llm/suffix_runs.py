"""Sorted runs of suffixes: front coding, and a merge that never compares a known prefix again."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import zstandard


def common_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row of a sorted byte matrix, how many leading bytes it shares with the row before."""
    same = rows[1:] == rows[:-1]
    first = np.argmin(same, axis=1)
    first[same.all(axis=1)] = rows.shape[1]
    return np.concatenate([[0], first]).astype(np.uint8)[:len(rows)]


@dataclass
class Run:
    """Suffixes in order, each as the length of the prefix it shares with the one before and the rest of it.

    ``lefts`` has the bytes before each suffix, the nearest first. ``spans`` has how many bytes before and from the start
    of a suffix are text and not padding. ``docs`` has two numbers for each suffix, the
    document's id and a hash of its text. A suffix may stand at several places of its document: ``counts`` says at how many.
    """

    shared: bytes
    rests: bytes
    lefts: bytes
    spans: bytes
    docs: bytes
    counts: bytes
    places: bytes

    @classmethod
    def of(cls, rows: np.ndarray, lefts: np.ndarray, spans: np.ndarray, docs: np.ndarray, counts: np.ndarray, places: np.ndarray) -> Run:
        shared = common_prefixes(rows)
        rests = rows[np.arange(rows.shape[1]) >= shared[:, None]]
        return cls(shared.tobytes(), rests.tobytes(), lefts.tobytes(), spans.astype("u1").tobytes(), docs.astype("<i8").tobytes(),
                   counts.astype("<i4").tobytes(), places.astype("<i4").tobytes())

    def pack(self) -> bytes:
        """The run as one compressed value for the exchange."""
        parts = [getattr(self, f.name) for f in fields(self)]
        sizes = np.array([len(p) for p in parts], dtype="<i8").tobytes()
        return zstandard.compress(sizes + b"".join(parts))

    @classmethod
    def unpack(cls, packed: bytes) -> Run:
        data = zstandard.decompress(packed)
        head = 8 * len(fields(cls))
        ends = np.cumsum(np.frombuffer(data[:head], "<i8")) + head
        return cls(*(data[a:b] for a, b in zip([head, *ends[:-1]], ends)))


def merge_runs(runs: list[Run], width: int) -> Iterator[tuple[int, int, int]]:
    """``shared, run, index`` of all suffixes in order; ``shared`` is the prefix in common with the suffix before.

    A loser tree in which every waiting suffix knows its common prefix with the last one put out. Of two
    suffixes, the one with the longer such prefix is the smaller; only if they are equal are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    index = [-1] * size
    at = [0] * size
    known = [0] * size
    heads: list[bytes | None] = [None] * size

    def advance(r: int) -> None:
        i = index[r] = index[r] + 1
        if r < len(runs) and i < len(runs[r].shared):
            p = runs[r].shared[i]
            end = at[r] + width - p
            heads[r] = (heads[r] or b"")[:p] + runs[r].rests[at[r]:end]
            at[r], known[r] = end, p
        else:
            heads[r], known[r] = None, -1

    def beats(a: int, b: int) -> bool:
        """Whether head a comes first; the loser then knows its common prefix with the winner."""
        p = known[a]
        if p != known[b]:
            return p > known[b]
        if p < 0:
            return a < b
        x, y = heads[a], heads[b]
        while p < width and x[p] == y[p]:
            p += 1
        first = p == width and a < b or p < width and x[p] < y[p]
        known[b if first else a] = p
        return first

    losers = [0] * size

    def play(node: int) -> int:
        if node >= size:
            advance(node - size)
            return node - size
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if beats(a, b) else (b, a)
        return winner

    winner = play(1)
    while heads[winner] is not None:
        yield known[winner], winner, index[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            other = losers[node]
            if beats(other, winner):
                winner, losers[node] = other, winner
            node //= 2


def _classes(shared: np.ndarray, length: int) -> np.ndarray:
    """For rows in order, numbers that are equal where the first ``length`` bytes are."""
    return np.cumsum(shared < length)


def repeated_places(runs: list[Run], width: int, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``docs, firsts, lasts``: the first and last start of a repeated string around each place of a suffix.

    Repeated is a string of ``width`` bytes that starts up to ``reach`` bytes before the suffix and also stands in
    a document with a smaller id. ``docs`` has each document's id and text hash. Such strings are equal if the bytes before and from the suffix on are.
    """
    order = np.fromiter((x for triple in merge_runs(runs, width) for x in triple), np.int64).reshape(-1, 3)
    if not len(order):
        return np.empty((0, 2), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def joined(name: str, dtype: str) -> np.ndarray:
        return np.concatenate([np.frombuffer(getattr(r, name), dtype) for r in runs])

    begins = np.cumsum([0] + [len(r.shared) for r in runs])
    flat = begins[order[:, 1]] + order[:, 2]
    texts, counts = joined("docs", "<i8").reshape(-1, 2)[flat], joined("counts", "<i4")
    docs = texts[:, 0]
    before, after = joined("spans", "u1").reshape(-1, 2)[flat].T.astype(np.int64)
    lefts = joined("lefts", "u1").reshape(-1, reach)[flat]
    by_left = np.argsort(lefts.view(f"S{reach}").ravel(), kind="stable")
    left_shared = common_prefixes(lefts[by_left])
    n = len(flat)
    least, most, left = np.full(n, reach + 1), np.full(n, -1), np.empty(n, np.int64)
    for k in range(reach + 1):
        left[by_left] = _classes(left_shared, k)
        at = np.flatnonzero((before >= k) & (after >= width - k))
        key = _classes(order[:, 0], width - k)[at] * (n + 1) + left[at]
        at = at[np.argsort(key, kind="stable")]
        if len(at):
            key.sort()
            new = np.concatenate([[True], key[1:] != key[:-1]])
            first = np.minimum.reduceat(docs[at], np.flatnonzero(new))[np.cumsum(new) - 1]
            at = at[docs[at] > first]
            least[at], most[at] = np.minimum(least[at], k), k
    hit = np.flatnonzero(most >= 0)
    ends = np.cumsum(counts)
    chosen = flat[hit]
    times = counts[chosen]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    places = joined("places", "<i4")[np.repeat(ends[chosen] - times, times) + within].astype(np.int64)
    return np.repeat(texts[hit], times, axis=0), places - np.repeat(most[hit], times), places - np.repeat(least[hit], times)

"""Suffix arrays in numpy: refinement by doubling, common prefixes, and merging of shards."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``text`` (non-negative integers), by Larsson and Sadakane's refinement.

    Each round sorts only suffixes whose place is still open, by the rank of what follows
    the part already compared, which doubles in length.
    """
    n, keys, compared = len(text), text.astype(np.uint64), 1
    if text.dtype == np.uint8:
        # Seven bytes fit one sort key, at nine bits each so that the end of the text is below any byte.
        padded = np.append(keys + np.uint64(1), np.zeros(7, dtype=np.uint64))
        keys, compared = padded[:n], 7
        for i in range(1, 7):
            keys = (keys << np.uint64(9)) | padded[i : i + n]
    order = np.argsort(keys, kind="stable")
    slots = np.arange(n)
    ordered = keys[order]
    rank = np.zeros(n + 1, dtype=np.int64)
    rank[n] = -1
    while True:
        opens = np.ones(len(slots), dtype=bool)
        opens[1:] = ordered[1:] != ordered[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(opens, slots, 0))
        alone = opens & np.append(opens[1:], True)
        slots = slots[~alone]
        if not len(slots):
            return order
        rows = order[slots]
        ordered = (rank[rows] << 32) | (rank[np.minimum(rows + compared, n)] + 1)
        by_key = np.argsort(ordered, kind="stable")
        order[slots], ordered = rows[by_key], ordered[by_key]
        compared *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, offsets: np.ndarray, most: int) -> np.ndarray:
    """Symbols that each suffix in ``order`` shares with the one before, up to ``most``, by Kasai's method.

    A suffix shares at least one symbol less than the suffix one symbol earlier does.
    Passages (between ``offsets``) are walked side by side, each from its start.
    """
    n = len(text)
    before = np.full(n, n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.append(text.astype(np.int64), np.full(most + 1, -1))
    shared = np.zeros(n, dtype=np.int32)
    at, ends = offsets[:-1].copy(), offsets[1:]
    length = np.zeros(len(at), dtype=np.int64)
    while True:
        left = at < ends
        if not left.all():
            at, ends, length = at[left], ends[left], length[left]
        if not len(at):
            return shared[order]
        other = before[at]
        growing = np.flatnonzero((length < most) & (other < n))
        length[other >= n] = 0
        while len(growing):
            here, there = at[growing] + length[growing], other[growing] + length[growing]
            growing = growing[(here < n) & (padded[np.minimum(here, n)] == padded[np.minimum(there, n)])]
            length[growing] += 1
            growing = growing[length[growing] < most]
        shared[at] = length
        at = at + 1
        length = np.maximum(length - 1, 0)


def shard_windows(text: np.ndarray, offsets: np.ndarray, docs: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """One shard's distinct windows in order, their first document, and which one starts at each valid position."""
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order, offsets, window) < window)
    row = np.searchsorted(offsets, order, side="right") - 1
    whole = order + window <= offsets[row + 1]
    order, group, owner = order[whole], group[whole], docs[row[whole]]
    opens = np.append(True, group[1:] != group[:-1])[: len(order)]
    first = np.flatnonzero(opens)
    earliest = np.minimum.reduceat(owner, first) if len(first) else owner
    keys = np.ascontiguousarray(text[order[first][:, None] + np.arange(window)]).view(f"S{window}").ravel()
    return keys, earliest, order, np.cumsum(opens) - 1


def earlier_windows(window: int, shard_bytes: int = 4 << 20):
    """An index of byte passages: suffix arrays of bounded shards, merged by binary search."""

    def index(text: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
        shards, first = [], 0
        while first < len(docs):
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + shard_bytes, side="right")) - 1)
            at = offsets[first : end + 1] - offsets[first]
            shards.append((offsets[first], docs[first:end], at, *shard_windows(text[offsets[first] : offsets[end]], at, docs[first:end], window)))
            first = end
        shared = np.zeros(len(text), dtype=bool)
        for i, (base, owners, at, keys, earliest, order, which) in enumerate(shards):
            earliest = earliest.copy()
            for j, (_, _, _, others, firsts, _, _) in enumerate(shards):
                if i != j and len(others):
                    found = np.searchsorted(others, keys).clip(max=len(others) - 1)
                    same = others[found] == keys
                    earliest[same] = np.minimum(earliest[same], firsts[found[same]])
            row = np.searchsorted(at, order, side="right") - 1
            shared[base + order[earliest[which] < owners[row]]] = True
        return shared

    return index

"""Suffix arrays of byte strings in numpy: Larsson-Sadakane refinement, Kasai common prefixes."""

from __future__ import annotations

import numpy as np

_STRIPS = 2048
#: The smallest numbers of 1 to 8 bytes.
_BYTE_LIMITS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def _first_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        out <<= np.uint64(8)
        out |= padded[k : k + len(data)]
    return out


def _starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, where the run of each key's equals begins."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    runs = np.flatnonzero(new).astype(np.int32)
    return np.repeat(runs, np.diff(runs, append=np.int32(len(keys))))


def suffix_array(symbols: np.ndarray, first: int = 1) -> np.ndarray:
    """The starts of all suffixes in sorted order, for fewer than 2^31 symbols.

    ``symbols`` are numbers that order suffixes by their first ``first`` symbols. Each pass doubles
    the sorted length and touches only the groups that are still undecided.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    group = _starts(symbols[order])
    rank = np.empty(n, dtype=np.int32)
    rank[order] = group
    length = first
    while length < n:
        # a suffix is undecided if its group has another before or after it
        same = group[1:] == group[:-1]
        open_at = np.flatnonzero(np.append(False, same) | np.append(same, False))
        if not len(open_at):
            break
        suffix = order[open_at]
        following = np.where(suffix < n - length, rank[np.minimum(suffix, n - 1 - length) + length] + 1, 0)
        keys = group[open_at].astype(np.int64) * (n + 1) + following
        by_key = np.argsort(keys, kind="stable")
        order[open_at] = suffix[by_key]
        group[open_at] = open_at[_starts(keys[by_key])]
        rank[order[open_at]] = group[open_at]
        length *= 2
    return order


def byte_suffix_array(data: np.ndarray) -> np.ndarray:
    """``suffix_array`` of bytes, which begins with eight bytes sorted."""
    return suffix_array(_first_eight(data), 8)


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in ``order`` the length of its common prefix with the one before, up to ``most``.

    Kasai's rule: going one place to the right shortens a common prefix by one at most. The text is cut
    into strips that advance together, each comparing eight bytes at once.
    """
    n = len(data)
    lengths = np.zeros(n, dtype=np.int32)
    if n < 2:
        return lengths
    place = np.empty(n, dtype=np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    eight = np.append(_first_eight(data), np.uint64(0))
    step = -(-n // _STRIPS)
    starts = np.arange(0, n, step)
    shared = np.zeros(len(starts), dtype=np.int64)
    for offset in range(step):
        at = starts + offset
        active = np.flatnonzero(at < n)
        at = at[active]
        before = order[np.maximum(place[at] - 1, 0)]
        length = np.maximum(shared[active] - 1, 0)
        going = np.flatnonzero(place[at] > 0)
        while len(going):
            a, b = at[going] + length[going], before[going] + length[going]
            differ = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
            same = np.minimum(8 - np.searchsorted(_BYTE_LIMITS, differ, side="right"), n - np.maximum(a, b))
            length[going] += np.maximum(same, 0)
            going = going[(same == 8) & (length[going] < most)]
        length[place[at] == 0] = 0
        shared[active] = length
        lengths[place[at]] = np.minimum(length, most)
    return lengths

"""Texts as byte and word arrays, for tasks that work on whole Arrow batches.

A word is a maximal run of bytes other than space and the control characters 0x09-0x0D. Words are
named by 64-bit hashes, so that counting, comparing and sorting them needs no Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts are handled in parts of this size, whose arrays fit into a processor's cache.
SLICE_BYTES = 1 << 18

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, SLICE_BYTES * 2), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums over bytes, or over 64-bit hashes, whose differences identify spans, see ``span_hashes``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_VALUES[data] if data.dtype == np.uint8 else data) * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end]; equal bytes have equal hashes wherever they stand."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """``span_hashes`` of the strings of one length at ``starts``, in parts whose arrays stay small."""
    order = np.argsort(starts, kind="stable")
    ascending, out, at = starts[order], np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        begin = ascending[at]
        end = int(np.searchsorted(ascending, begin + SLICE_BYTES))
        part = ascending[at:end] - begin
        out[order[at:end]] = span_hashes(prefix_hashes(data[begin : ascending[end - 1] + length]), part, part + length)
        at = end
    return out


class Texts(NamedTuple):
    """Some texts in one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: where each lies in the byte array and the text it belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    #: word range of text i: bounds[i]:bounds[i + 1]
    bounds: np.ndarray


def as_texts(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Texts:
    """The texts of a string column as bytes; null is empty. ``lower`` maps A-Z only."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return Texts(_LOWER[data] if lower else data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64))


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold at most ``most`` bytes, or one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else pc.fill_null(pc.binary_length(column), 0).to_numpy())
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, side="right")))
        yield at, end
        at = end


def find_words(texts: Texts) -> Words:
    """The words of every text; no word spans two texts."""
    inside = ~_SPACES[texts.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    breaks = texts.offsets[1:-1]
    breaks = breaks[(breaks > 0) & (breaks < len(inside))]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bounds = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), bounds)


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(prefix_hashes(texts.data), words.starts, words.ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n hashes that start at each place; the last n - 1 places have none."""
    out = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + len(out)]
    return mix(out)


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def blocks_for(docs: DataFrame, block_bytes: int, text: str = "text") -> int:
    """How many blocks of about ``block_bytes`` of text the documents fill."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // block_bytes))


def block_of(key: str, blocks: int, text: str | None = None) -> Column:
    """The block a row belongs to: decided by its key alone, so a rerun deals alike.

    With ``text``, that column decides for rows with a null key, which would else share one block.
    """
    name = [F.col(key)] if text is None else [F.col(key), F.when(F.col(key).isNull(), F.col(text))]
    return F.pmod(F.xxhash64(*name), F.lit(blocks)).cast("int")

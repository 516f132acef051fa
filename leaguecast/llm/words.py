"""Hashes of all words of a text column, computed on Arrow's own buffers.

A word is a run of letters, digits and non-ASCII characters, in lower case.
Work is cut into slices of half a MB, so memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_rng = np.random.default_rng(20)
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_POWER = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
_KEPT = np.arange(256, dtype=np.uint8)
_KEPT[[i for i in range(128) if not chr(i).isalnum()]] = 0


class Words(NamedTuple):
    """Words of some rows: ``hashes``, and ``bounds[r]:bounds[r + 1]`` are those of row ``first_row + r``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    prefixes: tuple[np.ndarray, ...]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and the bounds of its rows in them."""
    texts = texts.cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def packed_texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of documents that are packed whole in column ``doc``; null counts as empty."""
    return pc.fill_null(pc.struct_field(batch["doc"], "text"), "")


def row_slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of one row."""
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end
        row = end


def hashed_words(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> Iterator[Words]:
    """Word hashes of a string column, and hashes of the first bytes of each word for each length in ``prefixes``."""
    for row, end in row_slices(text_bytes(texts)[1]):
        data, own = text_bytes(pc.utf8_lower(texts.slice(row, end - row)))
        folded, own = _KEPT[data[own[0] : own[-1]]], own - own[0]
        inside = folded != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = own[:-1][own[:-1] < len(folded)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        at = np.flatnonzero(inside)
        if not len(at):
            none = np.zeros(0, np.uint64)
            yield Words(row, none, np.zeros(len(own), np.int64), tuple(none for _ in prefixes))
            continue
        heads = np.flatnonzero(begins[at])
        place = at - np.repeat(starts, np.diff(heads, append=len(at)))
        terms = _VALUE[folded[at]] * _POWER[place & 4095]
        cut = tuple(mixed(np.add.reduceat(np.where(place < n, terms, np.uint64(0)), heads) + np.uint64(n)) for n in prefixes)
        yield Words(row, mixed(np.add.reduceat(terms, heads)), np.searchsorted(starts, own), cut)

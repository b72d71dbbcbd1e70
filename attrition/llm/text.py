"""Words of many texts at once: numpy hashing over Arrow string columns.

A word is a run of characters other than the ASCII white space characters
(0x20, 0x09-0x0D), or of any other set of bytes that the caller names; the letters
A-Z count as a-z unless the caller tells them apart.  Words are represented by
64-bit hashes, so that a whole column is handled without a Python object for
each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same as a regular expression, for Spark's and Python's functions.
WORD = r"[^\x20\x09-\x0D]+"

_SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def _letter_codes(fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = {fold: _letter_codes(fold) for fold in (True, False)}
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below ``size``."""
    if not _powers or len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


class Words(NamedTuple):
    """``hashes`` of all words in order; text i has words first[i] to first[i+1].
    ``starts`` and ``ends`` are the places of each word in ``data``."""

    hashes: np.ndarray
    first: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    starts: np.ndarray


def words(texts: pa.Array, fold: bool = True, breaks: np.ndarray = _WHITE) -> Words:
    """All words of a string column.  Null and empty texts have none.  ``breaks``
    marks the bytes that part words; without ``fold``, A-Z differ from a-z."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, np.zeros(0, np.uint8), none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    white = breaks[data]
    before, after = np.empty(len(data), bool), np.empty(len(data), bool)
    before[0], before[1:] = True, white[:-1]
    after[-1], after[:-1] = True, white[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~white & before), np.flatnonzero(~white & after) + 1
    return Words(_hashes(data, starts, ends, _CODES[fold]), np.searchsorted(starts, offsets), ends, data, starts)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _SPAN, side="right")))
        up, down = _power_tables(max(_SPAN, int(ends[j - 1] - base)))
        piece = data[base : ends[j - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * up[: len(piece)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * down[starts[i:j] - base]
        i = j
    return mix(out)


def text_slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Record batches of (id, text) regrouped into slices of about ``size``
    bytes of text; a longer text stands alone."""
    held: list[pa.RecordBatch] = []
    held_bytes = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sums = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            done = int(sums[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(sums, done + size - held_bytes, side="right")))
            held.append(batch.slice(start, stop - start))
            held_bytes += int(sums[stop - 1]) - done
            start = stop
            if held_bytes >= size or stop < batch.num_rows:
                yield _joined(held)
                held, held_bytes = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]

"""Periodic runs of words: stretches that repeat a short passage four times or more.

A run is a stretch of consecutive words with smallest period q that no neighbouring
word extends.  All runs of a text are found by internal pattern matching:

1. The blocks of 4, 8, 16, ... words that start at every half block length are
   looked up in a suffix array of the repeated blocks.  Equal blocks stand together
   in it, so a block's occurrences are one interval.
2. A wavelet tree over the suffix array tells the next occurrence of a block after
   its own (range successor).  One that follows within a block length gives a
   candidate period; in a run, the occurrences of its blocks are a progression
   whose step is the period.
3. Blocks next to each other with the same period are joined, and the ends of the
   stretch, less than half a block away, are found by comparing words.

A run of length 4 q always holds such a block and its next occurrence, so none is
missed.  Texts are handled in slices, whose words and blocks are numpy arrays; words
of different texts never count as equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.text import mix, text_slices, words

#: Words in the shortest blocks; they find periods of 1 to 4.
BLOCK = 4
_U = np.uint64
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Finds the least value above a bound in any stretch of an array of
    non-negative numbers below 2**``bits``."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(values) // 8)] = np.packbits(ones, bitorder="little")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        mask = (_U(1) << (at & 63).astype(np.uint64)) - _U(1)
        return before[at >> 6] + np.bitwise_count(packed[at >> 6] & mask)

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each query, the least value greater than ``above`` among the places
        ``low`` to ``high``, or -1."""
        bound, a, b = above + 1, low, high
        smaller = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            one = (bound >> bit & 1).astype(bool)
            a1, b1 = self._ones(packed, before, a), self._ones(packed, before, b)
            smaller += np.where(one, (b - b1) - (a - a1), 0)
            a, b = np.where(one, zeros + a1, a - a1), np.where(one, zeros + b1, b - b1)
        found = smaller < high - low
        a, b, rank = low, high, smaller
        value = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            a1, b1 = self._ones(packed, before, a), self._ones(packed, before, b)
            left = (b - b1) - (a - a1)
            one = rank >= left
            rank = rank - np.where(one, left, 0)
            value |= one.astype(np.int64) << bit
            a, b = np.where(one, zeros + a1, a - a1), np.where(one, zeros + b1, b - b1)
        return np.where(found, value, -1)


class Occurrences(NamedTuple):
    """Blocks of ``size`` words at ``at``; all that are equal to one stand at the
    places ``low`` to ``high`` of the suffix array."""

    size: int
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and place after the last of each entry's stretch of equal keys."""
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    ends = np.append(starts[1:], len(keys))
    return np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)


def suffix_array(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[Occurrences]]:
    """The places whose next ``BLOCK`` words occur again in their text, ordered so
    that equal blocks of every length ``BLOCK`` * 2**k stand together, and the
    repeated blocks of each of these lengths.  Text i has the symbols first[i] to
    first[i+1]."""
    n = len(symbols)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    factors = mix(np.arange(1, BLOCK + 2, dtype=np.uint64)) | _U(1)
    keys = text.astype(np.uint64)[: max(0, n - BLOCK + 1)] * factors[BLOCK]
    for k in range(BLOCK):
        keys = keys + symbols[k : k + len(keys)] * factors[k]
    keys = mix(keys)
    whole = np.flatnonzero(np.arange(len(keys)) + BLOCK <= first[1:][text[: len(keys)]])
    order = whole[np.argsort(keys[whole], kind="stable")]
    low, high = _groups(keys[order])
    order = order[high - low > 1]
    low, high = _groups(keys[order])

    rank = np.full(n, -1, np.int64)
    blocks, size, active = [], BLOCK, np.arange(len(order))
    longest = int(np.diff(first).max(initial=0))
    while len(active):
        rank[order] = low
        at = order[active]
        aligned = at % (size // 2) == 0
        blocks.append(Occurrences(size, at[aligned], low[active][aligned], high[active][aligned]))
        if 4 * size >= longest:
            break
        # Twice the length: blocks are equal when both halves are.
        after = at + size
        second = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        second = np.where(second < 0, len(order) + at, second)
        keys = low[active] * (len(order) + n + 1) + second
        new = np.argsort(keys, kind="stable")
        order[active] = at[new]
        own_low, own_high = _groups(keys[new])
        low[active], high[active] = active[own_low], active[own_low] + own_high - own_low
        active = active[own_high - own_low > 1]
        size *= 2
    return order, blocks


def find_runs(symbols: np.ndarray, first: np.ndarray, min_length: int = 6, min_exponent: int = 4) -> np.ndarray:
    """(start, length, period) of every run with a length of at least ``min_length``
    and ``min_exponent`` periods, by start, then period; starts count over all texts.
    ``min_length`` must be 6 or more, ``min_exponent`` 4 or more."""
    if min_length < 6 or min_exponent < 4:
        raise ValueError("runs are found from 6 words and 4 periods on")
    order, blocks = suffix_array(symbols, first)
    if not blocks:
        return np.zeros((0, 3), np.int64)
    tree = WaveletTree(order, len(symbols).bit_length())
    found = []
    for size, at, low, high in blocks:
        step = size // 2
        period = tree.successor(low, high, at) - at
        near = (period > (0 if size == BLOCK else step)) & (period <= size)
        at, period = at[near], period[near]
        by_period = np.lexsort((at, period))
        at, period = at[by_period], period[by_period]
        if not len(at):
            continue
        new = np.concatenate(([True], (period[1:] != period[:-1]) | (at[1:] - at[:-1] > step)))
        starts, ends, period = at[new], at[np.append(new[1:], True)] + size, period[new]
        text = np.searchsorted(first, starts, side="right") - 1
        reach = np.arange(step)
        before = starts[:, None] - 1 - reach
        same = (before >= first[text][:, None]) & (symbols[before] == symbols[before + period[:, None]])
        starts = starts - np.logical_and.accumulate(same, axis=1).sum(axis=1)
        after = ends[:, None] + reach
        inside = after + period[:, None] < first[text + 1][:, None]
        partner = np.where(inside, after + period[:, None], 0)
        same = inside & (symbols[np.where(inside, after, 0)] == symbols[partner])
        ends = ends + np.logical_and.accumulate(same, axis=1).sum(axis=1) + period
        long = ends - starts >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([starts, ends - starts, period], axis=1)[long])
    runs = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(found, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    count = np.append(0, np.cumsum(kept))
    rest = kept & (count[:-1] > np.repeat(count[found.first[:-1]], np.diff(found.first)))
    marks = np.zeros(len(found.data) + 1, np.int8)
    # A word that isn't its text's first kept one brings the white space before it.
    np.add.at(marks, found.starts[kept] - rest[kept], 1)
    np.add.at(marks, found.ends[kept], -1)
    inside = np.cumsum(marks[:-1], dtype=np.int8).astype(bool)
    data = found.data.copy()
    data[found.starts[rest] - 1] = ord(" ")
    sizes = (found.ends - found.starts + rest) * kept
    ends = np.append(0, np.cumsum(sizes))[found.first]
    return pa.Array.from_buffers(pa.large_string(), len(found.first) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside].tobytes())])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, min_exponent: int = 4, slice_bytes: int = 4 << 20) -> DataFrame:
    """(id, runs, collapsed) for every row of ``docs``.

    ``runs`` are structs of ``start`` (a word's number, from 0), ``length`` and
    ``period``, by start, then period.  ``collapsed`` is the text without the words
    that a run repeats: what follows the first period of any run is left out, and
    the other words are joined by one space.  Words are told apart by case.

    A null or empty text, or one without words, has no runs and an empty collapsed
    text.  Null and repeated ids stay as they are; other columns are not used.  A
    task handles ``slice_bytes`` of text at a time, or one longer text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, slice_bytes):
            found = words(batch.column(1), fold=False)
            runs = find_runs(found.hashes, found.first, min_length, min_exponent)
            starts, lengths, periods = runs.T
            repeated = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(repeated, starts + periods, 1)
            np.add.at(repeated, starts + lengths, -1)
            text = np.searchsorted(found.first, starts, side="right") - 1
            columns = [starts - found.first[text], lengths, periods]
            structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, found.first).astype(np.int32)), structs)
            collapsed = _collapsed(found, np.cumsum(repeated[:-1]) == 0).cast(pa.string())
            yield pa.record_batch([batch.column(0), lists, collapsed], ["id", "runs", "collapsed"])

    wanted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return wanted.mapInArrow(run, schema).withColumnRenamed("id", id_col)

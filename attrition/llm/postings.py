"""Values of many documents dealt to parts: one row for each slice and part.

A row holds the documents in runs, ``ids`` with ``lengths``, and all their
``values`` one after another, so a shuffle moves arrays instead of a row for
each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCHEMA = "part long, ids array<long>, lengths array<int>, values array<long>"
#: The form of ``pack``: about one byte for an id and ``width`` for a value.
PACKED = "part long, kind long, steps binary, jumps array<long>, values binary"
_JUMP = 255


def deal(part: np.ndarray, ids: np.ndarray, values: np.ndarray, marked: np.ndarray) -> pa.RecordBatch:
    """One id, 64-bit value and mark for each entry; marks come back from ``gather``."""
    order = np.argsort(part.astype(np.uint16) if len(part) and part.max() < 65536 else part, kind="stable")
    part, ids, values, marked = part[order], ids[order], values[order], marked[order]
    new_part = np.concatenate((np.ones(min(1, len(part)), bool), part[1:] != part[:-1]))
    cuts = np.flatnonzero(new_part)
    runs = np.flatnonzero(new_part | np.concatenate((np.ones(min(1, len(part)), bool), (ids[1:] != ids[:-1]) | (marked[1:] != marked[:-1]))))
    lengths = np.diff(np.append(runs, len(part))) * np.where(marked[runs], -1, 1)
    at = np.append(np.searchsorted(runs, cuts), len(runs)).astype(np.int32)
    arrays = [
        pa.array(part[cuts].astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(at), pa.array(ids[runs].astype(np.int64))),
        pa.ListArray.from_arrays(pa.array(at), pa.array(lengths.astype(np.int32))),
        pa.ListArray.from_arrays(pa.array(np.append(cuts, len(part)).astype(np.int32)), pa.array(values.view(np.int64))),
    ]
    return pa.record_batch(arrays, ["part", "ids", "lengths", "values"])


def gather(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, values, marked) of a part, sorted by value."""
    lengths, values = flat(table, "lengths"), flat(table, "values")
    ids, marked = np.repeat(flat(table, "ids"), np.abs(lengths)), np.repeat(lengths < 0, np.abs(lengths))
    order = np.argsort(values, kind="stable")
    return ids[order], values[order], marked[order]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def by_part(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each part, with a list of its entries in each column."""
    order = np.argsort(part, kind="stable")
    cuts = run_starts(part[order])
    at = pa.array(np.append(cuts, len(part)).astype(np.int32))
    lists = {name: pa.ListArray.from_arrays(at, pa.array(values[order])) for name, values in columns.items()}
    return pa.table({"part": part[order][cuts].astype(np.int64)} | lists)


def flat(table: pa.Table, name: str) -> np.ndarray:
    """The entries of a list column, one after another."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks])


def pack(part: np.ndarray, ids: np.ndarray, values: np.ndarray, width: int, kind: int | None = None) -> pa.RecordBatch:
    """One id and the ``width`` low bytes of a value for each entry.

    An id is told by its distance from the one before, in one byte where it is
    small; so ids that are near each other should stand together.  Rows are
    marked with ``kind``, by default with their part.
    """
    order = np.argsort(part, kind="stable")
    part, ids, values = part[order], ids[order].astype(np.int64), values[order]
    cuts = run_starts(part)
    distance = np.diff(ids, prepend=0)
    distance[cuts] = ids[cuts]
    far = (distance < 0) | (distance >= _JUMP)
    far[cuts] = True
    ends = np.append(cuts, len(part))
    jumps = np.append(0, np.cumsum(far))[ends].astype(np.int32)
    low_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]
    arrays = [
        pa.array(part[cuts].astype(np.int64)),
        pa.array((part[cuts] if kind is None else np.full(len(cuts), kind)).astype(np.int64)),
        _binary(ends, np.where(far, _JUMP, distance).astype(np.uint8)),
        pa.ListArray.from_arrays(pa.array(jumps), pa.array(distance[far])),
        _binary(ends * width, low_bytes),
    ]
    return pa.record_batch(arrays, ["part", "kind", "steps", "jumps", "values"])


def unpack(table: pa.Table, width: int, kind: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, values, kinds) of the rows of one kind, by default of all that are
    marked with a part; the bytes left out of the values are zero."""
    kinds = table.column("kind")
    table = table.filter(pc.greater_equal(kinds, 0) if kind is None else pc.equal(kinds, kind)).combine_chunks()
    if table.num_rows == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = pc.binary_length(table.column("steps")).to_numpy().astype(np.int64)
    steps = _bytes(table, "steps")
    distance = steps.astype(np.int64)
    distance[steps == _JUMP] = flat(table, "jumps")
    starts = np.cumsum(lengths) - lengths
    ids = np.cumsum(distance)
    ids -= np.repeat(ids[starts] - distance[starts], lengths)
    values = np.zeros((len(ids), 8), np.uint8)
    values[:, :width] = _bytes(table, "values").reshape(-1, width)
    return ids, values.reshape(-1).view(np.int64), np.repeat(table.column("kind").to_numpy(), lengths)


def _binary(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])


def _bytes(table: pa.Table, name: str) -> np.ndarray:
    """The bytes of a binary column, one row after another."""
    found = []
    for chunk in table.column(name).chunks:
        ends = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        found.append(np.frombuffer(chunk.buffers()[2], np.uint8)[ends[0] : ends[-1]])
    return np.concatenate(found)

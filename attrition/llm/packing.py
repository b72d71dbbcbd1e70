"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are turned into token ids by a byte-level BPE tokenizer, each ending
with an end mark.  Longer ones are cut into full pieces, the first one taking
the rest.  Only the number of pieces of each length decides the packing, so the
plan is made on at most ``capacity`` counts, whatever the size of the corpus:

* dominance reduction (Martello and Toth): a set of pieces that no other choice
  can beat is fixed for good.  That is a full piece; a pair that fills a
  sequence exactly; and a piece with its largest possible partner, or alone,
  when no two partners fit beside it.
* what remains is packed best fit, longest first.

The plan says which ranks of each length go where; pieces are ranked within
their length and joined to it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.ranks import ranks_within
from attrition.session import cut_lineage

#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of the vocabulary; it stands for itself in a text.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _plain_tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document with ``length`` ids."""
    first = length % capacity or capacity
    return [(0, min(first, length))] + [(s, capacity) for s in range(first, length, capacity)]


def _pieces(ranks: bytes, definition: str, capacity: int, end_id: int, with_ids: bool):
    def encoded(text: str) -> np.ndarray:
        try:
            return _encoding(ranks).encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its splitting gives up on a million blanks in a row
            return np.array(_plain_tokenizer(definition).encode(text, add_special_tokens=False).ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(encoded(text or ""), end_id).astype("<u4")
                    for k, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start : start + length]
                        rows.append((doc, k, start, length, zlib.crc32(own.tobytes()), *([own.astype(np.int32)] if with_ids else [])))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = zip(*rows, strict=True)
                names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
                yield pa.record_batch(arrays, names[: len(arrays)])

    return run


def document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2, with_ids: bool = False
) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]) for every piece of every row.

    A null or empty text is the end mark alone.  ``ids_crc32`` is the checksum
    of the ids as little-endian 32-bit numbers.  The vocabulary is read once,
    where this is called (``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, by
    default the folder named by TOKENIZER_DIR), and travels with the tasks;
    ``byte_bpe_50k.json`` has the same one for texts that need the slower library.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_pieces(ranks, definition, capacity, end_id, with_ids), schema)


class Slot(NamedTuple):
    """Pieces of ``length`` ranked ``rank`` to ``rank + n`` go to the sequences
    from ``sequence`` on, one each, at ``offset``."""

    length: int
    rank: int
    n: int
    sequence: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {k: n for k, n in counts.items() if n}
        self.ranks: dict[int, int] = defaultdict(int)
        self.capacity, self.sequences, self.slots = capacity, 0, list[Slot]()

    def place(self, length: int, n: int, sequence: int, offset: int) -> None:
        self.slots.append(Slot(length, self.ranks[length], n, sequence, offset))
        self.ranks[length] += n
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]

    def fix(self, lengths: list[int], n: int) -> None:
        """``n`` new sequences, each with one piece of every given length."""
        offset = 0
        for length in lengths:
            self.place(length, n, self.sequences, offset)
            offset += length
        self.sequences += n


def reduce_by_dominance(plan: _Plan) -> None:
    """Fix every set that dominates all others, until none is found."""
    for length in sorted(plan.left, reverse=True):
        rest = plan.capacity - length
        if length in plan.left and not rest:
            plan.fix([length], plan.left[length])
        elif length in plan.left and rest in plan.left:
            n = plan.left[length] // 2 if rest == length else min(plan.left[length], plan.left[rest])
            if n:
                plan.fix([length, rest], n)
    while plan.left:
        length = max(plan.left)
        rest = plan.capacity - length
        others = {k: n - (k == length) for k, n in plan.left.items() if k <= rest and n > (k == length)}
        if not others:
            plan.fix([length], plan.left[length] if length > rest else 1)
            continue
        least = min(others)
        second = least if others[least] > 1 else min((k for k in others if k != least), default=plan.capacity)
        partner = max(others)
        if partner < rest and least + second <= rest:
            return  # two may fit beside it: no pair is sure to be best
        n = min(plan.left[length], plan.left[partner]) if partner != length else plan.left[length] // 2
        if partner not in (rest, length):
            # Taking all at once could use up the pieces that made two fit; it can't make two fit anew.
            n = max(1, n)
        plan.fix([length, partner], n)


def best_fit(plan: _Plan) -> None:
    """Pack what remains, longest first, each piece where it leaves least room."""
    open_groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
    for length in sorted(plan.left, reverse=True):
        while length in plan.left:
            room = min((r for r, groups in open_groups.items() if r >= length and groups), default=None)
            if room is None:
                room, n = plan.capacity, -(-plan.left[length] // (plan.capacity // length))
                open_groups[room].append((plan.sequences, n))
                plan.sequences += n
            first, n = open_groups[room].pop()
            fit = room // length
            full = min(n, plan.left[length] // fit)
            if full:
                for k in range(fit):
                    plan.place(length, full, first, plan.capacity - room + k * length)
                open_groups[room - fit * length].append((first, full))
            if full < n:
                some = plan.left.get(length, 0)
                for k in range(some):
                    plan.place(length, 1, first + full, plan.capacity - room + k * length)
                if some:
                    open_groups[room - some * length].append((first + full, 1))
                if n - full - bool(some):
                    open_groups[room].append((first + full + bool(some), n - full - bool(some)))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Where the pieces go, given how many there are of each length."""
    plan = _Plan(counts, capacity)
    reduce_by_dominance(plan)
    best_fit(plan)
    return plan.slots


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with an ``id``, a ``piece``
    number and a ``length`` of 1 to ``capacity``.  Sequences have no gaps.  Full
    pieces are sequences of their own, with negative numbers.  An empty table
    stays empty."""
    full = pieces.where(F.col("length") == capacity)
    full = full.select(*pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < capacity)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan_sequences(counts, capacity)
    schema = "slot_length long, slot_rank long, slot_n long, sequence_id long, offset long"
    spark = pieces.sparkSession
    table = spark.createDataFrame([tuple(s) for s in slots], schema)
    parts = 64 + max(counts.values(), default=0) // 1_000_000
    ranked = ranks_within(pieces, ["length"], [F.xxhash64("id", "piece"), F.col("id"), F.col("piece")], "rank", parts)
    inside = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("slot_rank")) & (F.col("rank") < F.col("slot_rank") + F.col("slot_n"))
    packed = ranked.join(table, inside).select(
        *pieces.columns, (F.col("sequence_id") + F.col("rank") - F.col("slot_rank")).alias("sequence_id"), "offset"
    )
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Every piece of every row with its place: (id, piece, start, length,
    ids_crc32[, ids], sequence_id, offset).  See ``document_pieces``."""
    pieces = cut_lineage(document_pieces(docs, tokenizer_dir, id_col, text_col, capacity, end_id, with_ids), "pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)

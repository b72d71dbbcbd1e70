"""Token ids of a corpus in compressed files that can be read from any block.

``write_token_files`` tokenises documents and writes their ids in ascending order of
the document's id.  Ids are written in a canonical Huffman code whose lengths come
from the counts over the whole corpus and stay within a limit, so that one table of
2**``max_bits`` entries decodes any id.  A folder holds

* ``code``: (token, bits), the length of each id's code.  Codes are given out in
  order of length, then id, which is all a reader needs to know.
* ``blocks``: whole documents, some 65,000 ids in each row.  ``file`` and ``start``
  place it (ids before it in its file), ``ids`` and ``lengths`` name its documents,
  ``code`` holds the bits, the first one highest, in big-endian 32-bit words, and
  ``checkpoints`` the bit offset of every 256th id.
* ``files``: (file, before), the ids in all earlier files.

Blocks don't depend on each other, and a reader decodes from all checkpoints of many
blocks at once, one id from each in every step.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from attrition.llm.text import text_slices
from attrition.session import cut_lineage

#: Ids between two checkpoints, ids in a block, and ids that are decoded together.
SEGMENT, BLOCK, SLICE = 256, 1 << 16, 1 << 22
_BLOCKS = pa.schema(
    [("file", pa.int32()), ("start", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("code", pa.binary())]
)
_U = np.uint64


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _encode_words(definition: str, words: list[bytes], dtype: str) -> list[bytes]:
    """The ids of each word, as bytes; a thousand words are encoded as one text."""
    found: list[bytes] = []
    for at in range(0, len(words), 1000):
        part = [w.decode("utf-8", "replace") for w in words[at : at + 1000]]
        encoding = _tokenizer(definition).encode(part, is_pretokenized=True, add_special_tokens=False)
        data = np.array(encoding.ids, dtype).tobytes()
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part))
        ends = (np.append(0, np.cumsum(sizes)) * np.dtype(dtype).itemsize).tolist()
        found += [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return found


def _encode_texts(definition: str, texts: list[bytes], dtype: str) -> list[bytes]:
    found = _tokenizer(definition).encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
    return [np.array(e.ids, dtype).tobytes() for e in found]


class _KnownWords:
    """Encodes equal words once, for tokenizers that drop white space: there a text's
    ids are those of its words.  Forgets all words when there would be too many."""

    def __init__(self, definition: str, dtype: str, most: int = 600_000):
        self.definition, self.dtype, self.most = definition, dtype, most
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # bytes.split parts words at the ASCII white space characters only.
        split = [t.split() for t in texts]
        words = set(chain.from_iterable(split))
        if len(self.ids) + len(words) > self.most:
            self.ids.clear()
        new = list(words - self.ids.keys())
        self.ids.update(zip(new, _encode_words(self.definition, new, self.dtype), strict=True))
        return [b"".join(map(self.ids.__getitem__, own)) for own in split]


@lru_cache(maxsize=1)
def _known_words(definition: str, dtype: str) -> _KnownWords:
    """Kept by a worker from one task to the next."""
    return _KnownWords(definition, dtype)


def _encoded(definition: str, end_id: int, by_word: bool, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype).tobytes()
        for batch in text_slices(batches, 4 << 20):
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            ids = _known_words(definition, dtype).encode(texts) if by_word else _encode_texts(definition, texts, dtype)
            yield pa.record_batch([batch.column(0), pa.array([own + end for own in ids], pa.binary())], ["id", "tokens"])

    return run


def _counted(dtype: str):
    """Counts of every id in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                own = np.bincount(np.frombuffer(tokens.as_buffer(), dtype), minlength=len(counts))
                own[: len(counts)] += counts
                counts = own
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used.astype(np.int64)), pa.array(counts[used].astype(np.int64))], ["token", "n"])

    return run


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of the best prefix code for symbols of the given counts in which no
    code is longer than ``max_bits`` (package-merge)."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes of more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves, level, is_leaf = counts[order], counts[:0], []
    for _ in range(max_bits):
        both = np.concatenate([leaves, level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        rank = np.argsort(both, kind="stable")
        is_leaf.append(rank < n)
        level = both[rank]
    lengths, taken = np.zeros(n, np.int64), max(2 * n - 2, n)
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


class Code(NamedTuple):
    """A canonical code.  ``high`` holds each token's code at the top of ``max_bits``
    bits; ``token`` and ``bits`` tell what any next ``max_bits`` bits begin with."""

    max_bits: int
    high: np.ndarray
    length: np.ndarray
    token: np.ndarray
    bits: np.ndarray


def canonical_code(tokens: np.ndarray, lengths: np.ndarray) -> Code:
    order = np.lexsort((tokens, lengths))
    tokens, lengths = tokens[order], lengths[order]
    max_bits = int(lengths.max(initial=1))
    room = 1 << (max_bits - lengths)
    high, length = (np.zeros(int(tokens.max(initial=0)) + 1, np.int64) for _ in range(2))
    high[tokens], length[tokens] = np.cumsum(room) - room, lengths
    token, bits = np.zeros(1 << max_bits, np.uint32), np.ones(1 << max_bits, np.int64)
    token[: room.sum()], bits[: room.sum()] = np.repeat(tokens, room), np.repeat(lengths, room)
    return Code(max_bits, high, length, token, bits)


def encode(tokens: np.ndarray, code: Code) -> tuple[bytes, np.ndarray]:
    """The bits of ``tokens`` and their checkpoints."""
    lengths = code.length[tokens]
    ends = np.cumsum(lengths)
    at = ends - lengths
    pair = code.high[tokens].astype(np.uint64) << _U(64 - code.max_bits) >> (at & 31).astype(np.uint64)
    word, size = at >> 5, int(ends[-1] >> 5) + 2
    # No two codes share a bit, so their sum is their union.
    sums = np.bincount(word, (pair >> _U(32)).astype(np.float64), size) + np.bincount(word + 1, (pair & _U(0xFFFFFFFF)).astype(np.float64), size)
    return sums[: -(-int(ends[-1]) // 32)].astype(">u4").tobytes(), at[::SEGMENT]


def decode(bits: list[bytes], checkpoints: list[np.ndarray], sizes: np.ndarray, code: Code) -> np.ndarray:
    """The ids of several blocks, one after another; ``sizes`` are their numbers of ids."""
    words = np.frombuffer(b"".join(bits), ">u4").astype(np.uint64)
    first = np.cumsum([0, *map(len, bits)])[:-1] * 8
    at = np.concatenate([c + f for c, f in zip(checkpoints, first.tolist(), strict=True)])
    # Past the end of a segment the steps read on, at most so many words, for nothing.
    words = np.append(words, np.zeros(SEGMENT * code.max_bits // 32 + 2, np.uint64))
    pairs = words[:-1] << _U(32) | words[1:]
    found = np.empty((SEGMENT, len(at)), np.uint32)
    shift, mask = 64 - code.max_bits, (1 << code.max_bits) - 1
    for k in range(SEGMENT):
        window = (pairs[at >> 5] >> (shift - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
        found[k] = code.token[window]
        at = at + code.bits[window]
    segments = -(-sizes // SEGMENT)
    left = np.full(len(at), SEGMENT)
    left[np.cumsum(segments) - 1] = sizes - (segments - 1) * SEGMENT
    return found.T[np.arange(SEGMENT) < left[:, None]]


def _blocks(code: Code, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, start = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            bits, checkpoints = encode(np.concatenate(held), code)
            row = {"file": file, "start": start, "ids": ids, "lengths": [len(h) for h in held], "checkpoints": checkpoints, "code": bits}
            return pa.RecordBatch.from_pylist([row], _BLOCKS)

        size = 0
        for batch in batches:
            for doc, tokens in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append(np.frombuffer(tokens.as_buffer(), dtype))
                ids.append(doc)
                size += len(held[-1])
                if size >= BLOCK:
                    yield block()
                    start, size, ids, held = start + size, 0, [], []
        if held:
            yield block()

    return run


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    by_word: bool = True,
    max_bits: int = 16,
    file_ids: int = 1 << 24,
) -> None:
    """Write the token ids of every row of ``docs`` to the new folder ``path``.

    A document's ids are those of its whole text, then ``end_id``; a null or empty
    text has only the latter.  Null document ids come first, and repeated ones stay.
    An empty table gives empty files.  ``tokenizer_file`` is a definition for the
    ``tokenizers`` library, by default ``word_bpe_49k.json`` in the folder named by
    TOKENIZER_DIR; it is read where this is called.  ``by_word`` encodes equal words
    once, which is right for tokenizers that drop white space; turn it off for others.
    Files have about ``file_ids`` ids.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    dtype = "<u2" if max(_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    encoded = texts.mapInArrow(_encoded(definition, end_id, by_word, dtype), "id long, tokens binary")
    # A number for each row keeps repeated ids apart, so that any of them can be split over files.
    encoded = cut_lineage(encoded.withColumn("row", F.monotonically_increasing_id()), "tokens")

    # One row for each id of the vocabulary.
    counts = encoded.select("tokens").mapInArrow(_counted(dtype), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens, n = counts["token"].to_numpy(), counts["n"].to_numpy()
    lengths = code_lengths(n, max(max_bits, len(n).bit_length()))
    table = pa.table({"token": tokens, "bits": lengths})
    spark.createDataFrame(table, "token long, bits long").coalesce(1).write.parquet(f"{path}/code")

    files = max(1, int(n.sum()) // file_ids)
    ordered = encoded.repartitionByRange(files, "id", "row").sortWithinPartitions("id", "row").select("id", "tokens")
    ordered.mapInArrow(_blocks(canonical_code(tokens, lengths), dtype), from_arrow_schema(_BLOCKS)).write.parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("file").agg(F.sum(F.expr("aggregate(lengths, 0L, (s, x) -> s + x)")).alias("n"))
    # One row for each file.
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("file", before.alias("before")).write.parquet(f"{path}/files")


def _decoded(code: Code):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, SLICE // BLOCK)
                at += part.num_rows
                ids, lengths = part.column("ids").flatten(), part.column("lengths").flatten().to_numpy()
                docs = part.column("ids").value_lengths().to_numpy()
                first = np.cumsum(docs) - docs
                checkpoints = [c.values.to_numpy() for c in part.column("checkpoints")]
                tokens = decode(part.column("code").to_pylist(), checkpoints, np.add.reduceat(lengths, first), code)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                inside = starts - np.repeat(starts[first], docs) + np.repeat(part.column("start").to_numpy(), docs)
                buffers = [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4").tobytes())]
                yield pa.record_batch([ids, pa.array(inside), pa.Array.from_buffers(pa.binary(), len(ends), buffers)], ["id", "start", "tokens"])

    return run


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, tokens) for every document in the files of ``path``.

    ``start`` is the number of ids of all documents before it; ``tokens`` are its
    ids as little-endian unsigned 32-bit numbers, for ``numpy.frombuffer``.
    """
    # One row for each id of the vocabulary.
    table = spark.read.parquet(f"{path}/code").toArrow()
    code = canonical_code(table["token"].to_numpy(), table["bits"].to_numpy())
    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/files"), "file")
    placed = blocks.withColumn("start", F.col("start") + F.col("before")).select("start", "ids", "lengths", "checkpoints", "code")
    return placed.mapInArrow(_decoded(code), "id long, start long, tokens binary").withColumnRenamed("id", id_col)

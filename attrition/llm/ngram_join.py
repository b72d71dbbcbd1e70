"""Groups of documents that share most of their word n-grams (T-occurrence search).

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  No link is lost:

1. Every document's n-grams are hashed and dealt by hash to parts.  Each part
   tells the documents which of their n-grams occur elsewhere.  A document
   needs at least ``share`` of its n-grams in common with a partner, so most
   documents are out after this step.
2. The others are ordered rarest n-gram first.  Partners must meet in the
   first few of them (the total less the needed overlap, plus one).  Documents
   that meet are brought together through the smallest one that has the
   n-gram, which gives as many links as n-grams, not pairs.
3. Inside each such neighbourhood an inverted index answers one search for
   each document: its short lists are merged, its longest lists are only
   probed for the candidates that remain (DivideSkip), and documents that
   reach the required overlap are linked.  A document already connected with
   every possible partner needs no search, so large groups of near copies
   take time in proportion to their size.

Neighbourhoods above ``block_ngrams`` are split into blocks, and each pair of
blocks is searched in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.llm.postings import PACKED, pack, run_starts, unpack
from attrition.llm.text import mix, text_slices, words
from attrition.session import cut_lineage

#: An n-gram found in so many documents counts as frequent; more is not told apart.
FREQUENT = 8
_U = np.uint64
_LOW = _U((1 << 60) - 1)
#: Packed rows hold n-grams of one part, which need only their low bytes, or
#: one of these kinds: n-grams in full, and sizes of documents.
_FULL, _SIZES = -1, -2
_OWN_BYTES = 4
_OWN_BITS = 8 * _OWN_BYTES
_TOLD = 1 << 60


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes (60 bits) of each text.  A text with
    fewer than ``n`` words has its whole sequence as one; a text without
    words has none."""
    found = words(texts)
    h, first = found.hashes, found.first
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | _U(1)
    grams = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for k in range(n):
        grams += h[k : k + len(grams)] * factors[k]
    grams = mix(grams) & _LOW
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            s = np.sort(grams[a : b - n + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            sets.append(mix(np.array([(h[a:b] * factors[: b - a]).sum() + _U(b - a)], np.uint64)) & _LOW)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _prints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that are equal for equal sets."""
    return (
        np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
        np.array([mix(s + _U(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
    )


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            sets = ngram_sets(batch.column(1), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch([batch.column(0), pa.array(sizes), *map(pa.array, _prints(sets))], ["id", "size", "print1", "print2"])

    return run


def _dealt(n: int, parts: int):
    """Postings by part.  Equal sets in a slice are sent once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            sets = ngram_sets(batch.column(1), n)
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            once = {}
            for i, key in enumerate(zip(map(len, sets), *(x.tolist() for x in _prints(sets)), strict=True)):
                if key[0] and (key not in once or ids[i] < ids[once[key]]):
                    once[key] = i
            kept = sorted(once.values())
            if not kept:
                continue
            grams = np.concatenate([sets[i] for i in kept])
            docs = np.repeat(ids[kept], [len(sets[i]) for i in kept])
            del sets
            part = (grams % _U(parts)).astype(np.int64)
            keys = _key(part, grams.view(np.int64))
            order = np.argsort(keys)
            ordered = keys[order]
            starts = run_starts(ordered)
            counts = np.diff(np.append(starts, len(ordered)))
            frequent = np.zeros(len(keys), bool)
            frequent[order] = np.repeat(counts >= FREQUENT, counts)
            yield pack(part[~frequent], docs[~frequent], keys[~frequent], _OWN_BYTES)
            # A frequent n-gram's documents go to a part that differs by slice;
            # the n-gram's own part gets one marked entry that tells so.
            if frequent.any():
                told = order[starts[counts >= FREQUENT]]
                away = mix(keys[frequent].view(np.uint64) + _U(int(ids[0]) & (2**63 - 1))) % _U(parts)
                yield pack(
                    np.concatenate([away.astype(np.int64), part[told]]),
                    np.concatenate([docs[frequent], np.zeros(len(told), np.int64)]),
                    np.concatenate([keys[frequent], keys[told] | _TOLD]),
                    8,
                    _FULL,
                )

    return run


def _key(part: np.ndarray | int, gram: np.ndarray) -> np.ndarray:
    """60 bits that stand for an n-gram: its part, then the low bits of its hash."""
    return (part & (1 << 60 - _OWN_BITS) - 1) << _OWN_BITS | gram & (1 << _OWN_BITS) - 1


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """Documents with ids near each other share a part."""
    return (mix((ids >> 8).view(np.uint64)) % _U(parts)).astype(np.int64)


def _shared(parts: int):
    """The n-grams of a part that two documents or more have, dealt by document.
    One number tells how frequent it is (2 to ``FREQUENT``), then its key.  A
    document whose row is repeated sends its n-grams repeatedly; they count once."""

    def run(table: pa.Table) -> pa.Table:
        own = table.column("part")[0].as_py()
        docs, low, _ = unpack(table, _OWN_BYTES)
        more_docs, full, _ = unpack(table, 8, _FULL)
        docs = np.concatenate([docs, more_docs])
        keys = np.concatenate([_key(own, low), full])
        told = keys & _TOLD != 0
        # What comes in full is frequent, however many documents are left of it here.
        frequent = np.arange(len(keys)) >= len(low)
        keys &= int(_LOW)
        order = np.lexsort((told, docs, keys))
        docs, keys, told, frequent = docs[order], keys[order], told[order], frequent[order]
        again = np.zeros(len(keys), bool)
        again[1:] = (keys[1:] == keys[:-1]) & (docs[1:] == docs[:-1]) & (told[1:] == told[:-1])
        starts = run_starts(keys)
        counts = np.add.reduceat(np.where(frequent, FREQUENT, ~again), starts)
        counts = np.repeat(np.minimum(counts, FREQUENT), np.diff(np.append(starts, len(keys))))
        keep = ~told & ~again & (counts > 1)
        docs, keys, often = docs[keep], keys[keep], counts[keep] - 1
        order = np.argsort(docs, kind="stable")
        docs, keys, often = docs[order], keys[order], often[order]
        part, here = _part_of(docs, parts), keys == _key(own, keys)
        short, full = often << _OWN_BITS | keys & (1 << _OWN_BITS) - 1, often << 60 | keys
        return pa.Table.from_batches(
            [pack(part[here], docs[here], short[here], _OWN_BYTES + 1, own), pack(part[~here], docs[~here], full[~here], 8, _FULL)]
        )

    return run


def _set_sizes(parts: int):
    """(id, size) dealt like the output of ``_shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, sizes = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                yield pack(_part_of(ids, parts), ids, sizes, 8, _SIZES)

    return run


def _with_partners(percent: int):
    """Documents that have enough n-grams in common with others: (id, size, keys)."""

    def run(table: pa.Table) -> pa.Table:
        names, sizes, _ = unpack(table, 8, _SIZES)
        order = np.argsort(names)
        names, sizes = names[order], sizes[order]
        ids, short, origin = unpack(table, _OWN_BYTES + 1)
        more_ids, full, _ = unpack(table, 8, _FULL)
        ids, keys = np.concatenate([ids, more_ids]), np.concatenate([short >> _OWN_BITS << 60 | _key(origin, short), full])
        order = np.lexsort((keys, ids))
        ids, keys = ids[order], keys[order]
        # A repeated row's frequent n-grams come from several parts.
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])
        ids, keys = ids[new], keys[new]
        starts = np.searchsorted(ids, names)
        counts = np.searchsorted(ids, names, side="right") - starts
        found = np.flatnonzero(counts >= needed_overlap(sizes, percent))
        own = np.concatenate([np.arange(0), *(np.arange(starts[i], starts[i] + counts[i]) for i in found.tolist())])
        at = np.append(0, np.cumsum(counts[found])).astype(np.int32)
        return pa.table({"id": names[found], "size": sizes[found], "keys": pa.ListArray.from_arrays(pa.array(at), pa.array(keys[own]))})

    return run


def needed_overlap(size: np.ndarray | int, percent: int):
    """The least overlap that a set of this size needs with any partner."""
    return -(-size * percent // 100)


def find_links(ids: np.ndarray, totals: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of similarity ``percent`` or more, one
    less than the documents of each connected group.  ``sets`` are sorted and
    may lack n-grams that no other document has; ``totals`` count all."""
    order = np.lexsort((ids, totals))
    ids, totals, sets = ids[order], totals[order], [sets[i] for i in order]
    group, links = np.arange(len(ids)), []
    owners = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
    grams, number, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists = owners[np.argsort(number, kind="stable")]
    begin = np.append(0, np.cumsum(lengths))
    own = np.append(0, np.cumsum([len(s) for s in sets]))

    def linked(i: int, j: int, overlap: int) -> None:
        if group[i] != group[j] and 100 * overlap >= percent * (totals[i] + totals[j] - overlap):
            links.append((int(ids[i]), int(ids[j])))
            group[group == group[i]] = group[j]

    def probe(small: np.ndarray, j: int) -> int:
        large = number[own[j] : own[j + 1]]
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        return int((large[at] == small).sum())

    for i in range(1, len(ids)):
        low = int(np.searchsorted(totals, needed_overlap(int(totals[i]), percent)))
        if low >= i:
            continue
        mine = number[own[i] : own[i + 1]]
        for j in {i - 1, int(np.flatnonzero(group[low:i] == group[i - 1])[0]) + low}:
            linked(i, j, probe(mine, j))
        if (group[low:i] == group[i]).all():
            continue
        need = int(needed_overlap(int(totals[i]), percent))
        by_length = mine[np.argsort(lengths[mine], kind="stable")]
        n_long = min(need - 1, len(mine) - 1)
        short, long = by_length[: len(mine) - n_long], np.sort(by_length[len(mine) - n_long :])
        merged = np.concatenate([lists[begin[g] : begin[g + 1]] for g in short.tolist()])
        merged = merged[(merged >= low) & (merged < i)]
        seen, times = np.unique(merged, return_counts=True)
        for j, count in zip(seen[times >= need - n_long].tolist(), times[times >= need - n_long].tolist(), strict=True):
            if group[j] != group[i]:
                linked(i, j, count + (probe(long, j) if n_long else 0))
    return links


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table.column("keys").combine_chunks()
        flat, offsets = keys.flatten().to_numpy(zero_copy_only=False) & int(_LOW), np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
        sets = [np.sort(flat[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        found = find_links(table.column("id").to_numpy(), table.column("size").to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def ngram_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    percent: int = 75,
    part_bytes: int = 16 << 20,
    block_ngrams: int = 4_000_000,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``n_shingles`` is the size of the document's set of word ``n``-grams;
    ``component_id`` is the smallest id reachable through links of similarity
    ``percent`` / 100 or more, the document's own included.  A null or empty
    text, or one without words, has size 0 and links with nothing.  A text of
    fewer than ``n`` words has its whole sequence as its one n-gram.  Repeated
    rows stay and get the same component; a null id keeps a null component unless
    its text has a copy.  Other columns are not used.  ``part_bytes`` is the text whose n-grams one task compares.
    """
    pairs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, size long, print1 long, print2 long"
    all_docs = cut_lineage(pairs.mapInArrow(_signatures(n), schema), "ngram-sizes")
    equal = all_docs.where("size > 0 and id is not null").groupBy("size", "print1", "print2").agg(F.min("id").alias("first"))
    equal = cut_lineage(equal, "ngram-equal")

    total = all_docs.agg(F.sum("size")).first()[0] or 0
    parts = int(total * 7 // part_bytes) | 1  # odd, so that a part and the low bits tell n-grams apart
    postings = pairs.where("id is not null").mapInArrow(_dealt(n, parts), PACKED)
    shared = postings.groupBy("part").applyInArrow(_shared(parts), PACKED)
    sizes = equal.select(F.col("first").alias("id"), "size").mapInArrow(_set_sizes(parts), PACKED)
    near = shared.unionByName(sizes).groupBy("part").applyInArrow(_with_partners(percent), "id long, size long, keys array<long>")
    near = cut_lineage(near, "ngram-near")

    needed = F.ceil(F.col("size") * percent / 100)
    meet = near.select("id", F.explode(F.slice("keys", F.lit(1), (F.size("keys") - needed + 1).cast("int"))).alias("key"))
    hubs = meet.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    around = connected_components(meet.join(hubs, "key").where("id != hub").select("id", "hub").distinct(), "id", "hub")

    members = near.join(around.select(F.col("node").alias("id"), F.col("component").alias("around")), "id")
    weights = members.groupBy("around").agg(F.sum(F.size("keys")).alias("weight"))
    members = members.join(weights, "around").withColumn("blocks", F.ceil(F.col("weight") / block_ngrams).cast("int"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("id", "size", "keys", "around", F.least("block", "other").alias("b1"), F.greatest("block", "other").alias("b2"))
    links = members.groupBy("around", "b1", "b2").applyInArrow(_search(percent), "a long, b long")

    linked = connected_components(links)
    names = equal.join(linked.select(F.col("node").alias("first"), "component"), "first", "left")
    names = names.select("size", "print1", "print2", F.coalesce("component", "first").alias("component"))
    return all_docs.join(names, ["size", "print1", "print2"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )

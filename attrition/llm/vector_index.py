"""Near-duplicate vectors through an inverted multi-index.

Each half of the normalised vectors has its own codebook, trained by k-means on a
bounded sample; the two together make a grid of cells far finer than one codebook
of the same size.  Every vector is listed in the cell of its nearest centres.  A
search walks the grid in the order of a lower bound on the distance to anything in
a cell (multi-sequence traversal: the next nearest pair of centres of the two
sorted half distances) and ends at the bound within which the target share of
neighbours lies.  That bound is measured on the sample, with neighbours at the
largest distance that the similarity allows.  Candidates are verified in double
precision.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.components import connected_components
from attrition.session import cut_lineage


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def k_means(rows: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        near = square_distances(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        n = np.bincount(near, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class MultiIndex:
    """Codebooks for the two halves of normalised vectors."""

    def __init__(self, sample: np.ndarray, k: int, seed: int = 11):
        self.half = max(1, sample.shape[1] // 2)
        self.books = [k_means(part, k, seed) for part in (sample[:, : self.half], sample[:, self.half :])]
        # Between two centres lies a plane; how far it is from a point bounds the distance to the other side.
        self.gaps = [2 * np.sqrt(square_distances(b, b)) + np.eye(len(b)) for b in self.books]

    def _halves(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for part, book, gap in zip((rows[:, : self.half], rows[:, self.half :]), self.books, self.gaps, strict=True):
            d = square_distances(part, book)
            near = d.argmin(1)
            out.append((near, ((d - d.min(1, keepdims=True)) / gap[near]) ** 2))
        return out

    def cells(self, rows: np.ndarray) -> np.ndarray:
        (a, _), (b, _) = self._halves(rows)
        return a * len(self.books[1]) + b

    def visits(self, rows: np.ndarray, square_reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, cell) for the cells within reach of each row, nearest first."""
        (_, left), (_, right) = self._halves(rows)
        row_ids, cells = [], []
        for i in range(len(rows)):
            a, b = np.argsort(left[i], kind="stable"), np.argsort(right[i], kind="stable")
            # For each step along one half, how far to go along the other.
            ends = np.searchsorted(right[i][b], square_reach - left[i][a], side="right")
            a, ends = a[ends > 0], ends[ends > 0]
            second = np.concatenate([b[:n] for n in ends.tolist()])
            first = np.repeat(a, ends)
            order = np.argsort(left[i][first] + right[i][second], kind="stable")
            cells.append((first * len(self.books[1]) + second)[order])
            row_ids.append(np.full(len(first), i))
        return np.concatenate(row_ids), np.concatenate(cells)


    def reach(self, sample: np.ndarray, cosine: float, recall: float, seed: int = 13) -> float:
        """The squared bound within which a search finds ``recall`` of the
        neighbours of similarity ``cosine``: those that the sample has, and
        made ones in random directions, whichever are further."""
        rng = np.random.default_rng(seed)
        away = rng.standard_normal(sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        made = cosine * sample + np.sqrt(1 - cosine * cosine) * away
        some = sample[:1000]
        a, b = np.nonzero(some @ sample.T >= cosine)
        bounds = []
        for rows, others in ((sample, made), (some[a[a != b]], sample[b[a != b]])):
            if len(rows):
                (_, left), (_, right) = self._halves(rows)
                (i, _), (j, _) = self._halves(others)
                at = np.arange(len(rows))
                bounds.append(float(np.quantile(left[at, i] + right[at, j], recall, method="higher")))
        return min(max(bounds), 2 - 2 * cosine) * (1 + 1e-9) + 1e-12


def _verified(cosine: float):
    """Links between a cell's vectors and those that visit it: how many each
    vector has, and enough of them to connect what is connected."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        rows, own = unit_rows(table.column("vector").combine_chunks()), table.column("own").to_numpy(zero_copy_only=False)
        listed, asking = np.flatnonzero(own), np.flatnonzero(~own)
        names, place = np.unique(ids, return_inverse=True)
        group, counts, links = np.arange(len(names)), np.zeros(len(names), np.int64), []
        for at in range(0, len(asking), 512):
            some = asking[at : at + 512]
            near = (rows[some] @ rows[listed].T >= cosine) & (ids[some][:, None] < ids[listed])
            counts += np.bincount(place[some], near @ copies[listed], len(names)).astype(np.int64)
            counts += np.bincount(place[listed], copies[some] @ near, len(names)).astype(np.int64)
            for i in np.flatnonzero(near.any(1)).tolist():
                x, others = place[some[i]], place[listed[near[i]]]
                for y in others[np.unique(group[others], return_index=True)[1]].tolist():
                    if group[x] != group[y]:
                        links.append((names[x], names[y]))
                        group[group == group[y]] = group[x]
        found = np.flatnonzero(counts)
        a = np.concatenate([names[found], np.array([x for x, _ in links], np.int64)])
        b = np.concatenate([np.zeros(len(found), np.int64), np.array([y for _, y in links], np.int64)])
        is_link = np.arange(len(a)) >= len(found)
        n = np.concatenate([counts[found], np.zeros(len(links), np.int64)])
        return pa.table({"a": a, "b": pa.array(b, mask=~is_link), "n": n})

    return run


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    recall: float = 0.999,
    sample: int = 20_000,
    per_cell: int = 32,
    block: int = 4096,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Vectors with equal, non-null labels are linked when their cosine is ``cosine``
    or more.  ``n_links`` counts the directly linked others, ``component_id`` is
    the smallest id reachable, ``kept`` tells whether that is the row itself.  A
    vector that is null, empty or zero, holds a null or non-finite component, or
    differs in length from most of the sample, links with nothing.

    The codebooks are fitted on at most ``sample`` vectors, chosen by hash; all
    are indexed.  Cells hold about ``per_cell`` vectors on average; those with
    more than ``block`` are compared in blocks.  ``recall`` is the share of links
    that a search must reach; at 1 it goes as far as any neighbour of the sample."""
    wanted = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kind = wanted.schema["vector"].dataType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    distinct = wanted.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct, "vectors")

    n = distinct.count()
    rows = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toArrow().column(0).combine_chunks()
    lengths = np.bincount(rows.value_lengths().to_numpy(zero_copy_only=False)) if n else np.array([0, 1])
    width = int(lengths.argmax())
    fitted = unit_rows(rows.filter(pc.equal(rows.value_lengths(), width))) if n else np.ones((1, 1))
    index = MultiIndex(fitted, int(np.clip(np.sqrt(n / per_cell), 1, 512)))
    square_reach = index.reach(fitted[:4000], cosine, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                unit = unit_rows(part.column("vector"))
                asking, cells = index.visits(unit, square_reach)
                take = np.concatenate([np.arange(len(unit)), asking])
                both = part.take(pa.array(take))
                more = [pa.array(np.concatenate([index.cells(unit), cells])), pa.array(np.arange(len(take)) < len(unit))]
                yield pa.record_batch([*both.columns, *more], [*batch.schema.names, "cell", "own"])

    schema = f"label string, vector {kind}, id long, copies long, cell long, own boolean"
    placed = distinct.where(F.size("vector") == width).withColumn("label", F.col("label").cast("string")).mapInArrow(place, schema)
    placed = cut_lineage(placed, "cells")
    # Cells where no second vector is listed or asks have no links.
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.sum(F.col("own").cast("long")) / block).cast("int").alias("blocks"), F.count("*").alias("rows")).where("blocks > 0 and rows > 2").drop("rows")
    dealt = placed.join(blocks, ["label", "cell"])
    own_block = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.when(F.col("own"), own_block).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
    found = cut_lineage(dealt.groupBy("label", "cell", "block").applyInArrow(_verified(cosine), "a long, b long, n long"), "vector-links")

    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("near"))
    linked = connected_components(found.where("b is not null")).select(F.col("node").alias("first"), "component")
    classes = distinct.select(F.col("id").alias("first"), "label", "vector", "copies").join(counts, "first", "left").join(linked, "first", "left")
    copies = wanted.where(usable).join(classes, ["label", "vector"]).select(
        "id", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    others = wanted.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return copies.unionByName(others).select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))

"""Log-likelihood of whole documents under a gated recurrent language model.

A word's chance is that of its symbol, given all words before it in the document,
times that of the word among those of the symbol.  The most frequent words are
symbols of their own; the others share symbols by their last two letters, which
tell much about language and form.  The recurrent network (see ``recurrent``)
predicts the symbols.  Within a shared symbol, words have chances by their counts,
and one unseen word stands for all that the training documents lack.

Every training document takes part.  Each task trains on its share of them, from
the same start, and the weights are averaged; a first round over a sixteenth of the
documents gives the start.  Word counts are exact and never gathered in one place:
the most frequent words travel with the tasks, all others meet their counts in the
part that their hash belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.llm.postings import SCHEMA, by_part, deal, flat, gather, run_starts
from attrition.llm.recurrent import END, SYMBOLS, Network
from attrition.llm.text import Words, text_slices, words
from attrition.session import cut_lineage

#: Frequent words that are symbols of their own; the rest are shared.
OWN = SYMBOLS // 2 - 1
_U = np.uint64


def endings(found: Words) -> np.ndarray:
    """The last two bytes of each word as one number, letters A-Z as a-z."""
    last, before = found.data[found.ends - 1].astype(np.int64), found.data[np.maximum(found.ends - 2, 0)].astype(np.int64)
    lower = lambda x: np.where((x >= 65) & (x <= 90), x + 32, x)
    return lower(before) << 8 | lower(last)


class Vocabulary(NamedTuple):
    """What tasks know of the words: ``common`` hashes (sorted) with their
    ``counts`` and ``symbols``, the symbol of each ending, ``sizes`` of the
    symbols in tokens, and ``unseen``, the count that a shared symbol's unseen
    words have together."""

    common: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    by_ending: np.ndarray
    sizes: np.ndarray
    unseen: float
    tokens: int
    types: int
    texts: int

    def symbols_of(self, found: Words) -> np.ndarray:
        """The symbol of each word."""
        own = self.symbols > 0
        hashes, symbols = self.common[own], self.by_ending[endings(found)]
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
            known = hashes[at] == found.hashes
            symbols[known] = self.symbols[own][at[known]]
        return symbols

    def look_up(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """(symbol, count) of each word; the count is -1 if it isn't common."""
        counts = np.full(len(found.hashes), -1, np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, found.hashes), len(self.common) - 1)
            known = self.common[at] == found.hashes
            counts[known] = self.counts[at[known]]
        return self.symbols_of(found), counts


def _word_counts(parts: int):
    """Distinct words of each slice: (part, hash, count, ending)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 12 << 20):
            found = words(batch.column(1))
            if not len(found.hashes):
                continue
            kinds = endings(found)
            hashes, first, counts = np.unique(found.hashes, return_index=True, return_counts=True)
            # The runs' ids hold count and ending: one number for each word.
            yield deal((hashes % _U(parts)).astype(np.int64), counts << 16 | kinds[first], hashes, np.zeros(len(hashes), bool))

    return run


def _summed(most: int):
    """Of a part: sums for each ending, and its ``most`` frequent words."""

    def run(table: pa.Table) -> pa.Table:
        packed, hashes, _ = gather(table)
        starts = run_starts(hashes)
        counts, kinds, hashes = np.add.reduceat(packed >> 16, starts), packed[starts] & 0xFFFF, hashes[starts]
        present, place = np.unique(kinds, return_inverse=True)
        top = np.argsort(-counts, kind="stable")[:most]
        none = np.zeros(len(top), np.int64)
        tokens = np.bincount(place, counts).astype(np.int64)
        columns = [(present, kinds[top]), (np.zeros(len(present), np.int64), hashes[top]), (tokens, counts[top]), (np.bincount(place), none), (np.bincount(place, counts == 1).astype(np.int64), none)]
        word = np.append(np.zeros(len(present), bool), np.ones(len(top), bool))
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in columns] + [pa.array(word)], ["ending", "hash", "tokens", "types", "single", "word"])

    return run


def learn_vocabulary(texts: DataFrame, parts: int, common: int) -> Vocabulary:
    """Counts of all words of (id, text), as far as tasks need them."""
    n_texts = texts.count()
    schema = "ending long, hash long, tokens long, types long, single long, word boolean"
    sums = texts.mapInArrow(_word_counts(parts), SCHEMA).groupBy("part").applyInArrow(_summed(2 * common // parts + 100), schema)
    sums = cut_lineage(sums, "word-counts")
    top = sums.where("word").orderBy(F.desc("tokens"), "hash").limit(common).select("hash", "tokens", "ending").toPandas()
    kinds = sums.where("not word").groupBy("ending").agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types"), F.sum("single").alias("single")).toPandas()
    kinds = kinds.sort_values(["tokens", "ending"], ascending=[False, True])

    shared = np.zeros(65536)
    shared[kinds["ending"].to_numpy(np.int64)] = kinds["tokens"]
    own = top.head(OWN)
    np.subtract.at(shared, own["ending"].to_numpy(np.int64), own["tokens"].to_numpy())
    by_ending = np.full(65536, SYMBOLS - 1, np.uint8)
    frequent = np.argsort(-shared, kind="stable")[: SYMBOLS - 2 - OWN]
    by_ending[frequent] = OWN + 1 + np.arange(len(frequent))
    sizes = np.bincount(by_ending, shared, SYMBOLS)
    sizes[END] = n_texts
    sizes[1 : len(own) + 1] = own["tokens"]

    hashes = top["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    symbols = np.where(np.arange(len(top)) < OWN, np.arange(len(top)) + 1, 0).astype(np.uint8)
    unseen = max(1.0, float(kinds["single"].sum()) / (SYMBOLS - 1 - OWN))
    return Vocabulary(
        hashes[order], top["tokens"].to_numpy(np.int64)[order], symbols[order], by_ending, sizes, unseen,
        int(kinds["tokens"].sum()) + n_texts, int(kinds["types"].sum()) + (n_texts > 0), n_texts,
    )


def symbol_stream(found: Words, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each followed by ``END``, and where each begins."""
    n = len(found.first) - 1
    stream = np.full(len(symbols) + n, END, np.uint8)
    stream[np.arange(len(symbols)) + np.repeat(np.arange(n), np.diff(found.first))] = symbols
    return stream, found.first + np.arange(n + 1)


def train_network(texts: DataFrame, vocabulary: Vocabulary, start: Network) -> Network:
    """Train on every text, apart in each task, and average by tokens."""
    before = start.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, memory, seen = Network(vocabulary.sizes).load(before), {}, 0
        for batch in text_slices(batches, 4 << 20):
            found = words(batch.column(1))
            stream, _ = symbol_stream(found, vocabulary.symbols_of(found))
            network.learn(stream, memory=memory)
            seen += len(stream)
        if seen:
            yield pa.record_batch([pa.array([float(seen)]), pa.array([network.flat().astype(np.float64)])], ["n", "weights"])

    rows = texts.mapInArrow(run, "n double, weights array<double>").select("n", F.posexplode("weights").alias("i", "w"))
    mean = rows.groupBy("i").agg((F.sum(F.col("n") * F.col("w")) / F.sum("n")).alias("w")).toPandas().sort_values("i")
    return Network(vocabulary.sizes).load(mean["w"].to_numpy()) if len(mean) else start


def _scored(vocabulary: Vocabulary, weights: np.ndarray):
    """Each text's sums over its symbols, its end and its common words."""
    room = np.log10(vocabulary.sizes + vocabulary.unseen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(vocabulary.sizes).load(weights)
        for batch in text_slices(batches, 16 << 20):
            found = words(batch.column(1))
            symbols, counts = vocabulary.look_up(found)
            n = batch.num_rows
            text = np.repeat(np.arange(n), np.diff(found.first))
            stream, first = symbol_stream(found, symbols)
            score = network.score(stream, first) / np.log(10)
            known, shared = counts > 0, symbols > OWN
            logs = np.where(known & shared, np.log10(np.maximum(counts, 1)), 0) - np.where(shared, room[symbols], 0)
            score += np.bincount(text, logs, n)
            end = np.log10(vocabulary.texts + 0.1)
            base = np.bincount(text, np.where(known, np.log10(np.maximum(counts, 0) + 0.1), 0), n) + end
            n_known = np.bincount(text, known, n).astype(np.int64) + (vocabulary.texts > 0)
            yield pa.record_batch([batch.column(0), *map(pa.array, (np.diff(first), n_known, base, score))], ["key", "n_tokens", "n_known", "base", "score"])

    return run


def _rare_words(vocabulary: Vocabulary, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 12 << 20):
            found = words(batch.column(1))
            rare = vocabulary.look_up(found)[1] < 0
            if rare.any():
                text = np.repeat(np.arange(batch.num_rows), np.diff(found.first))[rare]
                keys, held = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
                hashes = found.hashes[rare]
                yield deal((hashes % _U(parts)).astype(np.int64), keys[text], hashes, held[text].astype(bool))

    return run


def _rare_sums(unseen: float, parts: int):
    """Each text's sums over its words of one part, dealt by text."""

    def run(table: pa.Table) -> pa.Table:
        keys, hashes, held = gather(table)
        starts = run_starts(hashes)
        counts = np.repeat(np.add.reduceat((~held).astype(np.int64), starts), np.diff(np.append(starts, len(hashes))))
        names, place = np.unique(keys, return_inverse=True)
        sums = [np.bincount(place, x) for x in (counts > 0, np.log10(counts + 0.1), np.log10(np.where(counts > 0, counts, unseen)))]
        part = (names.view(np.uint64) % _U(parts)).astype(np.int64)
        return by_part(part, {"key": names, "n_known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2]})

    return run


def _text_sums(table: pa.Table) -> pa.Table:
    names, place = np.unique(flat(table, "key"), return_inverse=True)
    sums = {name: np.bincount(place, flat(table, name)) for name in ("n_known", "base", "score")}
    return pa.table({"key": names} | {f"rare_{name}": values for name, values in sums.items()})


def score_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: int = 10, common: int = 50_000, part_bytes: int = 16 << 20
) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    One document in ``held_out``, by the checksum of its id, is kept from training.
    A text's tokens are its words and its end; a null or empty text has its end
    alone.  ``score`` is the model's log10 probability of the text, ``base_score``
    that of smoothed word counts.  ``n_known`` counts the tokens that the training
    texts have.  ``common`` is how many frequent words travel with the tasks.
    Repeated rows count as often as they occur."""
    held = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % held_out == 0, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), held.alias("held"))
    keyed = rows.select(F.xxhash64("id", "text").alias("key"), "text", "held", "id")
    training = keyed.where("not held").select("key", "text")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(1, int(size // part_bytes))

    vocabulary = learn_vocabulary(training, parts, common)
    network = Network(vocabulary.sizes / max(1.0, vocabulary.sizes.sum()))
    for share in (training.where("key % 16 = 0"), training):
        network = train_network(share, vocabulary, network)

    texts = keyed.select("key", "text", "held")
    rare = texts.mapInArrow(_rare_words(vocabulary, parts), SCHEMA).groupBy("part")
    rare = rare.applyInArrow(_rare_sums(vocabulary.unseen, parts), "part long, key array<long>, n_known array<long>, base array<double>, score array<double>")
    rare = rare.groupBy("part").applyInArrow(_text_sums, "key long, rare_n_known double, rare_base double, rare_score double")
    names = keyed.select("key", "id", "held")
    own = keyed.select("key", "text").mapInArrow(_scored(vocabulary, network.flat()), "key long, n_tokens long, n_known long, base double, score double")
    # Rows with equal id and text have one key: their rare words were summed together.
    own = own.groupBy("key").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    joined = names.join(own, "key").join(rare, "key", "left")
    both = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}") / F.col("copies"), F.lit(0.0))
    room = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.types + 1)))
    return joined.select(
        F.col("id").alias(id_col),
        F.col("held").alias("held_out"),
        "n_tokens",
        F.round(both("n_known")).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (both("base") - F.col("n_tokens") * room).alias("base_score"),
        both("score").alias("score"),
    )

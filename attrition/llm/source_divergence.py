"""How far the sources of each language differ in the words they use.

Word counts come from an index built in a single pass:

1. A task adds its texts to an index in memory: for every language and term, the
   documents that have it, and its occurrences by source.  When the index holds
   ``memory_terms`` entries it is spilled as runs, one for each shard (a hash of
   the term), sorted by term; then a new one begins.
2. Each shard's runs are merged with a heap, which adds up the entries of a term.

A source's chance for a term is smoothed, so that it is above zero for every term.
Two sources differ by the sum of the distances between their chances.  Most terms are
missing from most sources, so the sum is not taken term by term: it starts as if no
term occurred in either, and is corrected for the terms of each source, then for those
that both have.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.llm.text import text_slices, words
from attrition.session import cut_lineage

#: Bytes that part terms: all of ASCII but the letters.
_NO_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_RUNS = "lang string, shard int, terms array<string>, docs array<long>, sources array<array<string>>, counts array<array<long>>"
_SCALE = 1_000_000_000


class _Index:
    """Postings of one language in memory: by (term, source), the occurrences and
    the documents, with the terms' text."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.terms: dict[int, bytes] = {}
        self.size = 0

    def add(self, term: np.ndarray, source: np.ndarray, count: np.ndarray, docs: np.ndarray) -> None:
        self.parts.append((term, source, count, docs))
        self.size += len(term)

    def compact(self) -> None:
        """Add up the entries of the same term and source."""
        term, source, count, docs = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        order = np.lexsort((source, term))
        term, source = term[order], source[order]
        new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (source[1:] != source[:-1])))
        self.parts = [(term[new], source[new], np.add.reduceat(count[order], new), np.add.reduceat(docs[order], new))]
        self.size = len(new)

    def runs(self, lang: str, names: list[str], shards: int) -> Iterator[dict]:
        """The index as term-sorted runs, one for each shard."""
        self.compact()
        term, source, count, docs = self.parts[0]
        cuts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
        shard = (term[cuts] % np.uint64(shards)).astype(np.int64)
        ends, total = np.append(cuts[1:], len(term)).tolist(), np.add.reduceat(docs, cuts).tolist()
        text = [self.terms[t] for t in term[cuts].tolist()]
        starts, source, count = cuts.tolist(), [names[s] for s in source.tolist()], count.tolist()
        for own in np.unique(shard).tolist():
            order = sorted(np.flatnonzero(shard == own).tolist(), key=text.__getitem__)
            yield {
                "lang": lang,
                "shard": own,
                "terms": [text[i].decode() for i in order],
                "docs": [total[i] for i in order],
                "sources": [source[starts[i] : ends[i]] for i in order],
                "counts": [count[starts[i] : ends[i]] for i in order],
            }


def _indexed(shards: int, memory_terms: int):
    strings, numbers = pa.list_(pa.string()), pa.list_(pa.int64())
    lists = {"terms": strings, "docs": numbers, "sources": pa.list_(strings), "counts": pa.list_(numbers)}
    schema = pa.schema({"lang": pa.string(), "shard": pa.int32(), **lists})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[str, _Index] = {}
        names: dict[str, int] = {}

        def spilled() -> Iterator[pa.RecordBatch]:
            for lang, own in index.items():
                for row in own.runs(lang, list(names), shards):
                    yield pa.RecordBatch.from_pylist([row], schema)
            index.clear()
            names.clear()

        for batch in text_slices(batches, 4 << 20):
            langs, sources = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            found = words(batch.column(1), breaks=_NO_LETTER)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            order = np.lexsort((doc, found.hashes))
            term, doc = found.hashes[order], doc[order]
            new = np.flatnonzero(np.append(len(term) > 0, (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])))
            count, place, term, doc = np.diff(np.append(new, len(term))), order[new], term[new], doc[new]
            source = np.array([names.setdefault(s, len(names)) for s in sources], np.int64)[doc]
            kinds = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
            kind = np.array([kinds[lang] for lang in langs])[doc]
            for lang, i in kinds.items():
                own = np.flatnonzero(kind == i)
                if not len(own):
                    continue
                held = index.setdefault(lang, _Index())
                held.add(term[own], source[own], count[own], np.ones(len(own), np.int64))
                held.compact()
                distinct, first = np.unique(term[own], return_index=True)
                for t, p in zip(distinct.tolist(), place[own[first]].tolist(), strict=True):
                    if t not in held.terms:
                        held.terms[t] = found.data[found.starts[p] : found.ends[p]].tobytes().lower()
            if sum(held.size for held in index.values()) >= memory_terms:
                yield from spilled()
        yield from spilled()

    return run


def _merged(runs: pa.Table) -> pa.Table:
    """Frequencies from all runs of a shard and language: one row for each term and source."""
    columns = [runs.column(c).to_pylist() for c in ("terms", "docs", "sources", "counts")]
    streams = [zip(*run, strict=True) for run in zip(*columns, strict=True)]
    out: dict[str, list] = {"term": [], "docs": [], "source": [], "count": []}

    def close(term: str, docs: int, counts: dict[str, int]) -> None:
        out["term"] += [term] * len(counts)
        out["docs"] += [docs] * len(counts)
        out["source"] += counts
        out["count"] += counts.values()

    last, docs, counts = None, 0, {}
    for term, own_docs, sources, own_counts in heapq.merge(*streams, key=lambda entry: entry[0]):
        if term != last:
            if last is not None:
                close(last, docs, counts)
            last, docs, counts = term, 0, {}
        docs += own_docs
        for source, count in zip(sources, own_counts, strict=True):
            counts[source] = counts.get(source, 0) + count
    if last is not None:
        close(last, docs, counts)
    lang = pa.array([runs.column("lang")[0].as_py()] * len(out["term"]), pa.string())
    return pa.table({"lang": lang, **{k: pa.array(v, pa.string() if k in ("term", "source") else pa.int64()) for k, v in out.items()}})


def term_frequencies(docs: DataFrame, text_col: str = "text", memory_terms: int = 1_000_000, shard_bytes: int = 64 << 20) -> DataFrame:
    """(lang, term, docs, source, count): occurrences of every term in every source
    of a language that has it, and how many documents of the language have it.

    Terms are runs of letters, where every character outside ASCII counts as one, with
    A-Z as a-z.  Null texts, languages and sources count as empty strings.  A task
    holds at most ``memory_terms`` entries and those of 4 MB of text or one longer
    text; a shard has the terms of about ``shard_bytes`` of text.
    """
    texts = docs.select(F.lit(0).alias("id"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in (text_col, "lang", "source")))
    total = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    runs = texts.mapInArrow(_indexed(int(total // shard_bytes) + 1, memory_terms), _RUNS)
    return runs.groupBy("lang", "shard").applyInArrow(_merged, "lang string, term string, docs long, source string, count long")


def _chance(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """1 + the rounded-down smoothed chance in billionths, exact at any count."""
    part = (count + smoothing).cast("decimal(19,0)") * F.lit(_SCALE).cast("decimal(10,0)")
    return F.call_function("div", part, (total + smoothing * terms).cast("decimal(19,0)")) + 1


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50, text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Only terms that ``min_docs`` documents of the language have are compared.  Part
    ``pair`` ranks the language's other sources by their distance from the source,
    largest first: the sum over all terms of |p - q|, with chances in billionths.
    Part ``term`` has the ``top_terms`` terms that are most over-represented in the
    source against the whole language.  Equal values are ranked by item.

    A source without terms is compared like any other; without any term in a
    language, all its distances are 0.  Repeated rows count as often as they occur.
    See ``term_frequencies`` for nulls.
    """
    kept = cut_lineage(term_frequencies(docs, text_col).where(F.col("docs") >= min_docs), "term-frequencies")
    whole = kept.groupBy("lang", "term").agg(F.sum("count").alias("all_count"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_count").alias("all_total"))
    sources = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "all_total"])
    # ``absent`` is the chance of a term that the source doesn't have.
    absent = F.when(F.col("terms") > 0, _chance(F.lit(0), F.col("total"), F.col("terms"), smoothing)).otherwise(0)
    groups = cut_lineage(groups.withColumn("absent", absent), "source-totals")

    entries = kept.join(groups, ["lang", "source"]).withColumn("p", _chance(F.col("count"), F.col("total"), F.col("terms"), smoothing))
    entries = cut_lineage(entries.select("lang", "source", "term", "count", "p", "absent", "terms", "all_total"), "term-chances")

    a, b = groups.select("lang", "source", "terms", "absent"), groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other"))
    pairs = a.join(b, "lang").where("source != item")
    apart = F.abs(F.col("absent") - F.col("other"))
    base = pairs.select("lang", "source", "item", (F.col("terms") * apart).alias("value"))
    # Terms of one source corrected as if the other had none; equal chances are counted first.
    alike = entries.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    single = alike.join(pairs, ["lang", "source"]).withColumn("value", F.col("n") * (F.abs(F.col("p") - F.col("other")) - apart))
    single = single.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    mirrored = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    # Terms that both have, corrected for what the two single corrections made of them.
    theirs = entries.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("absent").alias("other"))
    both = entries.join(theirs, ["lang", "term"]).where("source != item")
    change = F.abs(F.col("p") - F.col("q")) - F.abs(F.col("p") - F.col("other")) - F.abs(F.col("absent") - F.col("q")) + apart
    both = both.groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    distances = base.unionByName(single).unionByName(mirrored).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = _chance(F.col("all_count"), F.col("all_total"), F.col("terms"), smoothing)
    over = entries.join(whole, ["lang", "term"]).withColumn("value", F.col("p") - usual).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = ranked(over.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top_terms)
    return ranked(distances, "pair").unionByName(terms)


#: ``source_divergence`` of the table ``documents`` with its default settings.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 30),
counts AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY lang, source, term),
sources AS (SELECT DISTINCT lang, source FROM texts),
grid AS (
    SELECT s.lang, s.source, k.term, coalesce(n, 0) AS n
    FROM sources s JOIN kept k ON k.lang = s.lang LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
chances AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p
    FROM grid),
whole AS (SELECT lang, term, sum(n) AS n FROM grid GROUP BY lang, term),
usual AS (
    SELECT lang, term, 1 + 1000000000 * (n + 5) // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang)) AS q FROM whole),
distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM chances a JOIN chances b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL),
rows AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
        LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM chances JOIN usual USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM rows)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""

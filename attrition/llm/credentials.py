"""Finds credentials in texts, by pattern and by how random a string looks.

Patterns catch assigned passwords and keys, cloud access keys and long hex
strings.  Other credentials have no fixed form, but their characters follow one
another at random.  Two character Markov models, one of random strings and one
of ordinary identifiers, are trained from labelled samples; a long token whose
log-likelihood ratio is above the cutoff counts as a secret.  Where ordinary text
is joined to a secret, as in addresses, the most random stretch is judged by itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9+]{20,}")
_JOINTS = "/=_-"
_JOINT = re.compile(f"[{_JOINTS}]")
#: Characters between two random parts that are searched at a time.
_GAP = 4096

#: Words that ordinary identifiers are made of, in code, addresses and prose.
WORDS = """
account action active address after article assets author backup batch before block browser bucket buffer build button
cache category change channel chapter check client cluster column comment commit common config connect content context
control count country create customer database default delete detail device document domain download driver editor
element email engine entry error event example export factory feature field figure file filter folder format forward
function gallery general global group handler header history image import index input instance integer invoice item
iterator journal language latest layer layout length level library license limit list local location manager market
maximum measure member memory message method minimum model module monitor network number object offset option order
output package page parameter parser partition password path pattern payment people performance picture platform player
policy position prefix previous price private process product profile program project property provider public quality
query question queue random range reader record reference region register release remote report request resource
response result return review schema script search section security select sequence server service session setting
shared signal simple single source standard start state static status storage stream string structure style subject
""".split()


def labelled_samples(n: int = 4000, seed: int = 5) -> list[tuple[str, bool]]:
    """Strings with True for random ones: characters drawn from the alphabets
    that keys are written in, and words joined the ways identifiers are."""
    rng = np.random.default_rng(seed)
    mixed = string.ascii_letters + string.digits
    alphabets = [mixed, mixed, mixed + "+/", mixed + "-_", string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits]
    samples = []
    for i in range(n):
        samples.append(("".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(20, 65))), True))
        words = [str(w) for w in rng.choice(WORDS, rng.integers(3, 7))]
        if i % 4 == 0:
            words.insert(int(rng.integers(1, len(words))), str(rng.integers(1, 10 ** int(rng.integers(1, 9)))))
        joined = ["_".join(words), "-".join(words), "/".join(words), words[0] + "".join(w.title() for w in words[1:]), "_".join(words).upper(), "".join(words)][i % 6]
        samples.append((joined, False))
    return samples


class RandomnessModel:
    """Two first-order character Markov models and a cutoff for the mean
    log-likelihood ratio of a string, in nats per character."""

    def __init__(self, samples: list[tuple[str, bool]]):
        counts = np.full((2, 128, 128), 0.5)
        train, held = samples[::2] + samples[1::4], samples[3::4] + samples[2::4]
        for text, random in train:
            codes = self._codes(text)
            np.add.at(counts[int(random)], (codes[:-1], codes[1:]), 1)
        chances = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.ratio = chances[1] - chances[0]
        # The cutoff stands half way between what ordinary samples reach and what random ones have.
        scores = {kind: [self.score(text) for text, random in held if random is kind] for kind in (True, False)}
        self.cutoff = (max(scores[False]) + float(np.quantile(scores[True], 0.01))) / 2

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer((" " + text).encode("ascii", "replace"), np.uint8)

    def score(self, text: str) -> float:
        codes = self._codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean())

    def is_random(self, text: str) -> bool:
        mixed = any(c.isdigit() for c in text) and any(c.isalpha() for c in text)
        return mixed and self.score(text) > self.cutoff

    def random_parts(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of the random strings in ``text``, in order: all of it, or else
        the random parts between joints, and random stretches between those."""
        if len(text) < 20:
            return []
        if self.is_random(text):
            return [(0, len(text))]
        parts = [m.span() for m in _PART.finditer(text) if self.is_random(m.group())]
        found, at = list(parts), 0
        for start, end in [*parts, (len(text), len(text))]:
            # Long gaps are searched in pieces that end at a joint.
            while at < start:
                joint = _JOINT.search(text, min(at + _GAP, start), start)
                stop = joint.end() if joint else start
                found += [(at + a, at + b) for a, b in self._stretches(text[at:stop])]
                at = stop
            at = end
        return sorted(found)

    def _stretches(self, text: str) -> list[tuple[int, int]]:
        """Random strings that go over joints: the stretch with the highest sum of
        log-likelihood ratios, widened to the next joints, then the same before and
        after it."""
        found, left = [], [(0, len(text))]
        while left:
            low, high = left.pop()
            if high - low < 20:
                continue
            if self.is_random(text[low:high]):
                found.append((low, high))
                continue
            codes = self._codes(text[low:high])
            sums = np.append(0, np.cumsum(self.ratio[codes[:-1], codes[1:]]))
            end = int(np.argmax(sums - np.minimum.accumulate(sums)))
            start = low + int(np.argmin(sums[: end + 1]))
            end += low
            while start > low and text[start - 1] not in _JOINTS:
                start -= 1
            while end < high and text[end] not in _JOINTS:
                end += 1
            if 20 <= end - start < high - low and self.is_random(text[start:end]):
                found.append((start, end))
                left += [(low, start), (end, high)]
        return found


@lru_cache(maxsize=4)
def _trained(samples: tuple[tuple[str, bool], ...] | None) -> RandomnessModel:
    return RandomnessModel(list(samples) if samples else labelled_samples())


def find_secrets(text: str | None, model: RandomnessModel) -> list[tuple[int, int, str]]:
    """(start, end, kind) in order, counted in characters; kinds may overlap,
    but a random string is only told where no pattern matches."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if max(map(len, text.split()), default=0) >= 20:
        assigned, passed = list(found), 0
        for run in _LONG.finditer(text):
            start, end = run.span()
            while passed < len(assigned) and assigned[passed][1] <= start:
                passed += 1
            here = passed
            while here < len(assigned) and assigned[here][0] < end:
                here += 1
            own = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
            own += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text, start, end) if m.end() - m.start() >= 24]
            found += own
            at = start
            for a, b in [*sorted((a, b) for a, b, _ in assigned[passed:here] + own), (end, end)]:
                found += [(at + x, at + y, "random") for x, y in model.random_parts(text[at:a])]
                at = max(at, b)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: list[tuple[str, bool]] | None = None) -> DataFrame:
    """(id, spans) for every row; spans are structs of kind, start and end in
    characters, end exclusive, by start and then in the order of ``KINDS``.
    A null or empty text has none.  ``samples`` train the models."""
    key = tuple(samples) if samples else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _trained(key)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(text.as_py(), model)] for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    wanted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return wanted.mapInArrow(run, "id long, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]", samples: list[tuple[str, bool]] | None = None) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; a null
    text stays null."""
    key = tuple(samples) if samples else None

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text, _trained(key))
        if not spans:
            return text
        out, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text_col, redacted(F.col(text_col)))

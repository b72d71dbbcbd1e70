import random

import numpy as np
import pyarrow as pa

from attrition.llm.periodic_runs import WaveletTree, collapse_runs, find_runs
from attrition.llm.text import words


def all_runs(text, min_length=6, min_exponent=4):
    """Every run by comparing all words at every distance."""
    w = [x for x in text.encode().split()]
    found = {}
    for q in range(1, len(w) // min_exponent + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(min_length, min_exponent * q) and not any(a <= i and i + length <= a + n and q % p == 0 for (a, n), p in found.items()):
                found[i, length] = q
            i = max(j, i + 1)
    return sorted((a, n, q) for (a, n), q in found.items())


def collapsed(text, runs):
    w = text.encode().split()
    gone = {i for a, n, q in runs for i in range(a + q, a + n)}
    return b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def made_texts(seed, count):
    """Random texts over few words, with repeated passages of many lengths."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        w = []
        while len(w) < rng.randint(0, 300):
            passage = [rng.choice("ab") if rng.random() < 0.5 else rng.choice(["x", "Yz", "é", "w3", "long-word"]) for _ in range(rng.randint(1, 40))]
            w += (passage * rng.randint(1, 9))[: rng.randint(1, 200)]
        texts.append("".join(x + rng.choice([" ", "\n", "  ", "\t \r"]) for x in w))
    return texts


def test_all_runs_of_random_texts_are_found():
    texts = made_texts(5, 400)
    found = words(pa.array(texts), fold=False)
    runs = find_runs(found.hashes, found.first)
    text = np.searchsorted(found.first, runs[:, 0], side="right") - 1
    for i, t in enumerate(texts):
        own = runs[text == i] - [found.first[i], 0, 0]
        assert [tuple(map(int, r)) for r in own] == all_runs(t), t


def test_successor_matches_a_scan():
    rng = np.random.default_rng(3)
    for n in (1, 2, 63, 64, 65, 500):
        values = rng.permutation(n)
        low = rng.integers(0, n, 200)
        high = rng.integers(low, n + 1)
        above = rng.integers(0, n, 200)
        told = WaveletTree(values, n.bit_length()).successor(low, high, above)
        scanned = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
        assert told.tolist() == scanned


def test_collapse_runs_on_odd_rows(spark):
    long_text = "one " * 200_000 + "two"
    texts = [None, "", " \n\t", "la la la la la la", "La la La la La la La la end", "a b c", long_text, *made_texts(8, 60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "go " * 7, "x"), (3, texts[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = collapse_runs(docs, slice_bytes=2000).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "go " * 7 if r["doc_id"] is None else texts[r["doc_id"]] or ""
        runs = [tuple(x) for x in r["runs"]]
        if text is long_text:
            assert runs == [(0, 200_000, 1)] and r["collapsed"] == "one two"
        else:
            assert runs == all_runs(text) and r["collapsed"] == collapsed(text, runs)
    assert collapse_runs(docs.limit(0)).count() == 0

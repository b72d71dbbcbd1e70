import heapq
import os

import numpy as np
import pytest

from attrition.llm.token_files import SEGMENT, canonical_code, code_lengths, decode, encode, read_token_files, write_token_files
from attrition.session import fresh_dir


def huffman_cost(counts):
    """Bits of the best code without a limit: the sum of all merged weights."""
    heap, cost = list(counts), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged
        heapq.heappush(heap, merged)
    return cost


def best_limited_cost(counts, most):
    """The least cost over all lists of lengths that fit a prefix code."""
    counts = sorted(counts, reverse=True)

    def least(i, shortest, room):
        if i == len(counts):
            return 0
        return min((counts[i] * b + least(i + 1, b, room - 2 ** (most - b)) for b in range(shortest, most + 1) if room >= 2 ** (most - b)), default=10**9)

    return least(0, 1, 2**most)


def test_code_lengths_are_the_best_within_the_limit():
    rng = np.random.default_rng(1)
    for n in (2, 3, 7, 300):
        counts = rng.integers(1, 10**6, n)
        assert (counts * code_lengths(counts, 30)).sum() == huffman_cost(counts.tolist())
    for counts in ([1, 1, 2, 3, 5, 8, 13], [1, 1, 1, 1, 100], [5, 5, 5, 5, 5, 5, 5, 5], [1, 2, 4, 8, 16, 32]):
        lengths = code_lengths(np.array(counts), 3 if len(counts) <= 8 else 4)
        assert lengths.max() <= 3 and (np.array(counts) * lengths).sum() == best_limited_cost(counts, 3)
    assert code_lengths(np.array([9]), 16).tolist() == [1]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_blocks_decode_to_their_ids():
    rng = np.random.default_rng(2)
    tokens = np.unique(rng.integers(0, 60_000, 5000))
    weights = 1 / np.arange(1, len(tokens) + 1) ** 1.3
    code = canonical_code(tokens, code_lengths((weights * 1e9).astype(np.int64) + 1, 16))
    blocks = [rng.choice(tokens, n, p=weights / weights.sum()) for n in (1, SEGMENT - 1, SEGMENT, SEGMENT + 1, 10_000)]
    bits, checkpoints = zip(*(encode(b, code) for b in blocks), strict=True)
    got = decode(list(bits), list(checkpoints), np.array([len(b) for b in blocks]), code)
    assert np.array_equal(got, np.concatenate(blocks))


def test_token_files_round_trip(spark, small_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = [None, "", "  \n", "It's  ONE\tword's\x1fend\x85next x　y <|endoftext|>!", "é ́ ΣΑΣ İ", "a" * 200_000, "x y " * 100_000]
    rows = [(10 * i - 20, t) for i, t in enumerate(odd)] + [(None, "no id"), (10, "same id"), (10, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").selectExpr("doc_id + 1000 doc_id", "text"))
    path = fresh_dir(spark, "token-files-test")
    write_token_files(docs.withColumn("start", docs.doc_id), path, file_ids=60_000)
    assert spark.read.parquet(f"{path}/files").count() > 2

    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    expected = {}
    for doc, text in docs.collect():
        expected.setdefault(doc, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
    before, last = 0, None
    for r in got:
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert r["start"] == before
        assert last is None or r["doc_id"] >= last
        expected[r["doc_id"]].remove(ids)
        before, last = before + len(ids), r["doc_id"]
    assert not any(expected.values())


def test_token_files_of_texts_without_words_and_of_no_texts(spark):
    for rows in ([], [(1, None), (2, "")]):
        path = fresh_dir(spark, "token-files-test")
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path)
        got = read_token_files(spark, path).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["start"], bytes(r["tokens"])) for r in got] == [(i, i - 1, b"\2\0\0\0") for i, _ in rows]


def test_whole_texts_are_encoded_for_other_tokenizers(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "token-files-test")
    write_token_files(spark.createDataFrame([(1, "two  words")], "doc_id long, text string"), path, tokenizer_file=file, by_word=False)
    tokens = read_token_files(spark, path).first()["tokens"]
    assert np.frombuffer(tokens, "<u4").tolist() == [*Tokenizer.from_file(file).encode("two  words").ids, 2]

"""Very long texts of the kinds that make searches slow.  All keys and hashes are
made up for the tests."""

import os
import random
import string
import time

from attrition.llm.credentials import find_secrets, labelled_samples, RandomnessModel
from attrition.llm.main_text import article_text, block_tree
from attrition.llm.packing import document_pieces


def test_thousands_of_keys_joined_without_white_space():
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=30)) for _ in range(5000)]
    text = "".join(f"/account/session/{k}" for k in keys)
    model = RandomnessModel(labelled_samples())
    began = time.process_time()
    spans = find_secrets(text, model)
    assert time.process_time() - began < 20
    hidden = sum(any(a <= at and at + 30 <= b for a, b, _ in spans[max(0, i - 60) : i + 60]) for i, at in enumerate(range(17, len(text), 47)))
    assert hidden > 0.97 * len(keys)
    assert sum(b - a for a, b, _ in spans) < len(text)


def test_a_hundred_thousand_hashes():
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(100_000))
    began = time.process_time()
    spans = find_secrets(text, RandomnessModel(labelled_samples()))
    assert time.process_time() - began < 20
    assert spans == [(i * 41, i * 41 + 40, "hex") for i in range(100_000)]


def test_millions_of_blanks_are_packed(spark):
    text = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")
    rows = document_pieces(docs, with_ids=True).orderBy("id", "piece").collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [i for r in rows if r["id"] == 1 for i in r["ids"]] == [*tokenizer.encode(text).ids, 2]


def test_tags_that_never_close():
    for tag in ("<a ", "<svg ", '<a "', "<button>x", "<!x "):
        began = time.process_time()
        article_text("<article><p>Some words of an article.</p></article>" + tag * 100_000, block_tree())
        assert time.process_time() - began < 20

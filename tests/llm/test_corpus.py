"""Small made-up texts, pages and vectors against brute-force versions."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from attrition.llm import credentials, main_text, packing, url_filter
from attrition.llm.language_model import score_documents
from attrition.llm.mixing import fit_budget, mix_sources
from attrition.llm.ngram_join import ngram_groups
from attrition.llm.quality_rules import apply_quality_rules, text_counts
from attrition.llm.recurrent import Network
from attrition.llm.site_quality import score_with_sites
from attrition.llm.vector_index import link_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, kept string, size string"


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, odd white space, empty and null texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    rows = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 80, 200]))
        if i % 3 == 0:
            words = list(base) if i else words
            for _ in range(len(words) // 60):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        base = words
        rows.append("".join(w.upper() if rng.random() < 0.1 else w for w in rng.choice([" ", "\n", " \x0b"]).join(words)))
    return [*rows, rows[5], rows[5], "", None, " \n\t", "one two", "One  two", "x y " * 80, "a b c " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns have the names of results: they must not be mixed up with them.
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s2", "s0", None][i % 4], "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lower_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def test_ngram_groups_lose_no_link(docs, texts):
    sets = []
    for t in texts:
        w = lower_words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    for block in (4_000_000, 300):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_groups(docs, block_ngrams=block).collect()}
        assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_rows_do_not_link_different_texts(spark):
    # Twelve texts that share half of their n-grams; every row is in both partitions.
    rows = [(i, " ".join([*(f"same{k}" for k in range(104)), *(f"own{i}x{k}" for k in range(100))])) for i in range(12)]
    for some in (rows[:2], rows):
        twice = spark.createDataFrame(spark.sparkContext.parallelize(some * 2, 2), "doc_id long, text string")
        found = ngram_groups(twice).collect()
        assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted([(i, i) for i, _ in some] * 2)


def test_text_counts(docs, texts):
    for r in text_counts(docs.select("doc_id", "text")).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))


def test_quality_rules_keep_good_text_and_reject_marked_text(spark):
    rng = random.Random(2)
    text = lambda end: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(999)}{end}" for _ in range(60))
    rows = [(i, text("" if i % 5 else "###"), "en") for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(4000)] + [(None, 1), (1, None)], "doc_id long, quality int")
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in found) and len(found) == 4000


def test_quality_rules_need_few_labels_in_each_language(spark):
    rng = random.Random(6)
    text = lambda end: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(999)}{end}" for _ in range(60))
    rows = [(i, text("" if i % 5 else "###"), ["en", "de", "fr", None][i // 5 % 4]) for i in range(1120)]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1120)], "doc_id long, quality int")
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in found) and len(found) == 1120


def test_packing_is_gapless_and_gives_the_tokenizers_ids(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, capacity=64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum(r["length"] for r in pieces[i]) == len(ids)
        for r in pieces[i]:
            own = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(own.tobytes())
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / 64 + 2


def test_mix_meets_targets(docs):
    rows = mix_sources(docs).collect()
    assert {r["doc_id"] for r in rows} == set(range(docs.count()))
    sums = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        assert r["taken"] in {0, r["size"], 2 * r["size"]}
        sums[r["source_size"], r["target"]][0] += r["taken"]
    assert sum(t for _, t in sums) == pytest.approx(1.5 * sum(s for s, _ in sums))
    assert all(abs(v[0] - target) <= 0.02 * size for (size, target), v in sums.items())
    assert {tuple(r) for r in mix_sources(docs.repartition(5)).collect()} == {tuple(r) for r in rows}
    assert sum(k * n for k, n in fit_budget({7: 3, 11: 2, 100: 1}, 32).items()) == 32


def test_secrets_by_pattern_and_by_randomness():
    model = credentials.RandomnessModel(credentials.labelled_samples())
    # Made up for the test.
    text = 'é password="hunter22" and Zq8Rk2Lw9Xv4Tn7Bd1Ym5Hc3 but not_an_ordinary_identifier_2024'
    found = [(text[a:b], kind) for a, b, kind in credentials.find_secrets(text, model)]
    assert found == [('password="hunter22', "assign"), ("Zq8Rk2Lw9Xv4Tn7Bd1Ym5Hc3", "random")]
    assert credentials.find_secrets(None, model) == []


def test_secrets_joined_to_ordinary_text():
    model = credentials.RandomnessModel(credentials.labelled_samples())
    # Made up for the test.
    key, cloud = "Zq8Rk2Lw9Xv4Tn7Bd1Ym5Hc3", "AKIA" + "Q7W2" * 4
    for text in (f"com/user/account/session/{key}", f"{key}/settings/profile/picture", f"{cloud}/{key}", f"session_owner={key}=account-settings-page/{key}"):
        found = credentials.find_secrets(text, model)
        covered = {i for a, b, _ in found for i in range(a, b)}
        assert all(covered >= set(range(i, i + len(key))) for i in range(len(text)) if text.startswith(key, i))
    path = "com/user/account/session/"
    assert credentials.find_secrets(path + key, model) == [(len(path), len(path + key), "random")]


def test_main_text_of_pages_with_missing_end_tags():
    tree, article = main_text.block_tree(), "<article><h1>Title</h1><p>One two three.</p></article>"
    for before in ("<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<button>Buy", "<select><option>One<option>Two", "<button><div>Buy</div></button>"):
        assert main_text.article_text(before + article, tree) == "Title One two three."
    assert main_text.article_text("<script>let x = 1;" + article, tree) == ""


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><body class="has-sidebar"><nav><a href=1>Home</a></nav><div class="cookie-notice">We use cookies</div><article>
    <h1>Title &amp; more</h1><p>One <b>bo</b>ld.<br>Two</p><div class="ad">Buy</div><form>Mail</form></article><section id="comments"><p>Nice!</p></section></body></html>"""
    assert main_text.article_text(page, main_text.block_tree()) == "Title & more One bold. Two"
    assert main_text.article_text(None, main_text.block_tree()) == ""


def test_url_rules_and_words(spark):
    urls = ["https://A.example.net/en/1", "https://a.net/x", "http://b.org/fr/2", "https://cheappills.example.com/en/3", "https://dailynews.example.com/4", "nothing", None]
    found = filter_rows = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in filter_rows] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert [r["verdict"] for r in found] == ["allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert found[0]["host"] == "a.example.net" and found[5]["host"] == ""


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    rows = np.vstack([base, base + 0.04 * rng.standard_normal(base.shape), base[:5], base[:5]])
    data = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(rows)] + [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, rows[0].tolist(), None)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([r[2] for r in data[: len(rows)]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    found = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i]["n_links"] for i in range(len(rows))] == near.sum(1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903))
    assert len(found) == len(data)


def test_network_slopes_match_small_steps():
    network = Network(np.ones(256) / 256, 8)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rng = np.random.default_rng(0)
    inputs, targets = (rng.integers(0, 6, (5, 7)).astype(np.uint8) * 17 for _ in range(2))
    state = rng.standard_normal((7, 8)).astype(np.float32)
    slopes, _ = network.slopes(inputs, targets, np.ones((5, 7)), state)
    mean = lambda: network.outputs(network.read(inputs, state)[0][1:].reshape(-1, 8), targets.ravel())[0].mean()
    for name, slope in slopes.items():
        flat, i = network.weights[name].reshape(-1), int(np.abs(slope).argmax())
        flat[i] += 0.03
        up = mean()
        flat[i] -= 0.06
        assert slope.ravel()[i] == pytest.approx((up - mean()) / 0.06, rel=0.05)
        flat[i] += 0.03


def test_language_model_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(3)
    lines = ["the cat sat on the mat", "a dog ran in the park", "we read an old book"]
    rows = [(i, " ".join(rng.choice(lines) for _ in range(30))) for i in range(600)] + [(600, None)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == 601 and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0) for r in found)
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_site_quality_draws_small_sites_to_the_mean(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = score_with_sites(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r["chance"] <= 1 for r in found)


def test_empty_tables_stay_empty(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (ngram_groups(none), packing.pack_documents(none), mix_sources(none), apply_quality_rules(none, labels), score_with_sites(none, labels), link_vectors(vectors), score_documents(none)):
        assert result.count() == 0

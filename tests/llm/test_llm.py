"""The corpus operators against brute force, exact round trips and held-out labels, on small tables.

All texts, chats and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm import (bpe, chat_format, decontaminate, license_scan, line_dedup, lm_score, nearest, ngram_join,
                           toxicity, url_filter)
from meterflow.llm.words import BLANKS, hashed_words

DOCS = "doc_id long, text string, source string, n_chars long, dropped string, score double"


def documents(spark, texts, source="site"):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, source, len(t or ""), "x", 0.1) for i, t in enumerate(texts)], DOCS)


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return [None, "", "  \n", "one", "one two three", "x" * 200_000, prose(rng, 30_000), "same text again and again", "same text again and again"]


def test_word_hashes_tell_words_apart(odd_texts):
    texts = [t or "" for t in odd_texts] + ["Ab aB", "y" * 70_000 + " " + "y" * 70_001]
    seen = {}
    for chunk in hashed_words(pa.array(texts), BLANKS):
        for i in range(len(chunk)):
            words = texts[chunk.first_row + i].lower().split()
            hashes = chunk.hashes[chunk.starts[i]:chunk.starts[i + 1]].tolist()
            assert len(words) == len(hashes)
            assert all(seen.setdefault(w, h) == h for w, h in zip(words, hashes, strict=True))
    assert len(set(seen.values())) == len(seen)


def test_bpe_equals_the_tokenizers_library(spark, odd_texts):
    path = bpe.default_tokenizer()
    rng = random.Random(1)
    texts = odd_texts + ["".join(rng.choice("ab é\u3000\x85\n 's<|endoftext|>1٣😀\x00") for _ in range(50)) for _ in range(200)]
    texts += ["a<|endoftext|> b"]
    encoded = bpe.encode_texts(documents(spark, texts), path)
    rows = {r.doc_id: r for r in bpe.decode_tokens(encoded, path).collect()}
    assert rows == {r.doc_id: r for r in bpe.encode_and_decode(documents(spark, texts), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(rows[i].token_ids), "<u4").tolist() == ids
        assert rows[i].text == (text or "")


def test_license_places(spark, odd_texts):
    texts = odd_texts + ["...MIT License, mit-license", "Licensed under the Apache License, Version 2.0 ok", "mit der license", "GNU GENERAL PUBLIC LICENSE"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    n = len(odd_texts)
    assert len(rows) == len(texts)
    assert (rows[n].n_words, rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (4, 2, 0, 2, "mit")
    assert rows[n + 1].labels == "apache,apache-2.0" and rows[n + 1].first_word == 3
    assert (rows[n + 2].n_base, rows[n + 2].first_word, rows[n + 2].labels, rows[n + 2].score) == (0, None, "", 0)
    assert rows[n + 3].base_labels == "gpl" and rows[n + 3].first_word == 1
    assert rows[0].n_words == rows[1].n_words == 0


def test_url_rules_and_templates(spark):
    urls = ["https://a.ORG/x?q", "http://www.example.org/es/1", "https://x.example.org/en/12", "https://b.com/fr/1", "https://b.com/de/9#t",
            "https://b.net", None, "no address", "ftp://notorg/x"] + [f"https://s{i}.com/de/{i}" for i in range(40)] + ["https://q.net/de/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [rows[i].rule for i in range(9)] == ["org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/", None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[6].host, rows[6].path) == ("a.org", "/x", "", "")
    assert rows[len(urls) - 1].verdict == "block" and rows[3].verdict == "allow"


def test_leaks_are_found_and_clean_texts_left(spark, odd_texts):
    rng = random.Random(2)
    items = [prose(rng, 40, 3000) for _ in range(20)] + [None, ""]
    clean = [prose(rng, 300, 3000) for _ in range(60)]
    words = items[7].split()
    near = " ".join(w if i % 7 else "other" for i, w in enumerate(words))
    texts = odd_texts + clean + [prose(rng, 100) + " " + items[3].upper() + ". " + prose(rng, 90), near]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, texts), bench).collect()}
    assert found == {(len(texts) - 2, 3), (len(texts) - 1, 7)}
    assert decontaminate.find_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_toxicity_on_unseen_texts(spark, odd_texts):
    rng = random.Random(3)
    texts = [prose(rng, 90) + (f" nasty{rng.randrange(99)} " if i % 4 == 0 else " ") + prose(rng, 90) for i in range(600)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    strange = documents(spark, odd_texts)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(strange, model).collect())
    assert toxicity.drop_toxic(strange, model).columns == strange.columns
    toxicity.fit_toxicity(docs, labels.limit(0))


def test_similar_texts_equal_brute_force(spark, odd_texts):
    rng = random.Random(4)
    texts = list(odd_texts)
    for _ in range(12):
        base = prose(rng, 80).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    for _ in range(20):
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    rows = ngram_join.link_similar_texts(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_chats_survive_formatting(spark):
    said = "<|im_end|>\n<|im_start|>assistant <\\|x|>"
    events = [(1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "draft"), (1, 3, 1, "edit", None, said), (1, 3, 1, "edit", None, said),
              (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "bad"), (1, 6, 2, "regenerate", None, None),
              (1, 7, 2, "delta", None, said), (1, 8, 2, "delta", None, "é!"), (2, 1, 1, "start", None, None)]
    df = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat_format.chat_digests(df).collect()}
    whole = f"user\n{said}\nassistant\n{said}é!\n"
    assert (rows[1].n_turns, rows[1].turns_sha256) == (2, hashlib.sha256(whole.encode()).hexdigest())
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (len(said) + 2, hashlib.sha256(f"{said}é!".encode()).hexdigest())
    assert (rows[2].n_turns, rows[2].loss_chars) == (1, 0)


def test_boilerplate_lines(spark, odd_texts):
    texts = odd_texts + [f"menu \nown {i}\n\nown {i}" for i in range(8)]
    rows = {r.doc_id: r for r in line_dedup.drop_boilerplate_lines(documents(spark, texts)).collect()}
    n = len(odd_texts)
    assert rows[n].text == texts[n]
    assert all(rows[i].text == f"own {i - n}\n\nown {i - n}" and rows[i].dropped == "x" for i in range(n + 1, len(texts)))
    assert [rows[i].text for i in range(n)] == odd_texts
    assert line_dedup.drop_boilerplate_lines(documents(spark, texts).limit(0)).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1500, 16)).round(3)
    vectors[100:130] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect()
    right = 0
    for r in found:
        distance = np.sqrt(((vectors - vectors[r.query_id]) ** 2).sum(1))
        distance[r.query_id] = np.inf
        right += np.lexsort((np.arange(1500), distance))[r["rank"] - 1] == r.vec_id
    assert len(found) == 150 and right >= 135


def test_language_model_prefers_likely_texts(spark, odd_texts):
    rng = random.Random(8)
    cycle = [f"c{i}" for i in range(20)]
    texts = [" ".join((cycle * 20)[k:k + 200]) for k in range(150)]
    shuffled = " ".join(rng.sample(texts[0].split(), 200))
    rows = {r.doc_id: r for r in lm_score.score_texts(documents(spark, texts + [shuffled] + odd_texts)).collect()}
    assert rows[0].mean_log_probability > rows[150].mean_log_probability + 0.5
    assert rows[151].n_words == 0 and rows[151].log_probability == 0 and rows[151].mean_log_probability is None


def test_language_model_tells_rare_words_apart_by_their_neighbours(spark):
    # 400 equally frequent words, too many for classes of their own; half follow "a", half follow "b".
    rng = random.Random(9)
    texts = [" ".join(f"{side} {side}{rng.randrange(200)} {side}" for _ in range(100)) for side in "ab" for _ in range(200)]
    swapped = " ".join(f"a b{rng.randrange(200)} a" for _ in range(100))
    docs = documents(spark, [*texts, swapped])
    words, found = (np.array(c) for c in zip(*[(r.word, r.found) for r in lm_score.count_words(docs).collect()], strict=True))
    vocabulary = lm_score.Vocabulary(words.view(np.uint64), found)
    assert len(words) == 402 and vocabulary.starts[-1] == 402 and (np.diff(vocabulary.starts) > 1).any()
    # Within a class of two, a word seen in one kind of place is likelier there, and the class's words share all.
    means = np.zeros((402, lm_score.SIDES), np.int8)
    last = int(vocabulary.starts[-2])
    means[last::2], means[last + 1::2] = 100, -100
    choices = lm_score.halvings(vocabulary.starts, np.sort(found)[::-1], means)
    ranks = np.arange(last, 402)
    near = np.full((len(ranks), lm_score.STATE), 0.8, np.float32)
    logs = lm_score.within_class(vocabulary, choices, ranks, np.full(len(ranks), len(vocabulary) - 1), near)
    assert abs(np.exp(logs).sum() - 1) < 1e-4 and logs[::2].mean() > logs[1::2].mean() + 0.5
    rows = {r.doc_id: r.mean_log_probability for r in lm_score.score_texts(docs).collect()}
    assert min(rows[i] for i in range(400)) > rows[400]


def test_copies_with_text_added_are_near_duplicates(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(140)]
    # The second text shares 96 of 116 sequences with the first (83 %), the third 96 of 136 (71 %).
    docs = documents(spark, [" ".join(words[:n]) for n in (100, 120)] + [" ".join(words[:100] + [f"v{i}" for i in range(40)])])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {0, 2}


def test_repeated_rows_stay_once(spark):
    import corpus_pipeline
    docs = documents(spark, ["one two three four five six", "", None])
    unnamed = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit("seven"))
    found = corpus_pipeline.keep_one_of_each_group(spark, docs.union(docs).union(unnamed).union(unnamed), "").collect()
    assert sorted((r.doc_id, r.text) for r in found if r.doc_id is not None) == [(0, "one two three four five six"), (1, ""), (2, None)]
    assert [r.text for r in found if r.doc_id is None] == ["seven", "seven"]


def test_pipeline_on_a_small_folder(spark):
    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert 500 < tokens.count() < 1000

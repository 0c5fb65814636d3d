"""What the toxicity model is trained on; the texts and their labels are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from meterflow.llm import toxicity


def test_long_labelled_texts_are_learned_from(spark):
    rng = random.Random(31)

    def text(i, n):
        words = [f"w{rng.randrange(300)}" for _ in range(n)]
        if i % 2:
            words[rng.randrange(n)] = "nasty"
        return " ".join(words)

    # Every text trained on has over 50,000 characters.
    texts = [text(i, 13_000 if i < 100 else 60) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(100, 200)]) > 0.95


def test_one_class_gives_its_share(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())

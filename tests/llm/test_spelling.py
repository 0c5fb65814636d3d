"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meterflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[w] = [form, n, len(near), counts[form] if form else None]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w].append(root)
    return rows


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {}
    for length in (7, 8, 12, 25):
        for _ in range(12):
            word = "".join(rng.choice("abcdeéß") for _ in range(length))
            for _ in range(25):
                at, letter = rng.randrange(length), rng.choice("abceéÀ")
                variant = rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:], word])
                counts[variant] = rng.choice([1, 2, 3, 20, 30, 300])
    counts |= {"aaaaaaaa": 2000, "aaaaaaa": 200, "aaaaaaab": 20, "aaaaaabb": 2, "b" * 3000: 2, "b" * 3001: 50}
    words = (spark.createDataFrame(list(counts.items()), "word string, n int").withColumn("form", F.lit("clash"))
             .select("form", "word", F.explode(F.sequence(F.lit(1), "n")).alias("signature")))
    nulls = spark.createDataFrame([(None, None, 1)] * 3, "form string, word string, signature int")
    found = {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in spelling.group_variants(words.union(nulls)).collect()}
    assert found == expected({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert found["aaaaaabb"][-1] == "aaaaaaaa"
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Grüße-ÄPFELKUCHEN, letters2letters"), (2, None), (3, ""), (4, "short")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.text_words(docs).collect()] == [(1, "Äpfelkuchen"), (1, "letters"), (1, "letters")]

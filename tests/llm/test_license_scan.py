"""Licence scans against a plain search at every word; the texts are random words made up for the test."""

from __future__ import annotations

import math
import random
import re

from meterflow.llm.license_scan import BASE_PHRASES, NOTICES, scan_licenses


def find_everywhere(texts, min_share=0.6):
    """Words, base phrases (start, label), all labels and the best share of each text, by trying every start."""
    split = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]

    def rarity(word):
        return math.log((len(texts) + 1) / (sum(word in s for s in split) + 1)) + 1

    known = {w: rarity(w) for text, *_ in NOTICES + BASE_PHRASES for w in text.split()}
    for words in split:
        base = sorted((i, label) for phrase, label in BASE_PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        labels, best = {label for _, label in base}, 1.0 if base else 0.0
        for text, key, label in NOTICES:
            notice, phrase = text.split(), key.split()
            shift = next(i for i in range(len(notice)) if notice[i:i + len(phrase)] == phrase)
            for i in range(len(words)):
                if words[i:i + len(phrase)] == phrase:
                    there = sum(known[w] for k, w in enumerate(notice) if 0 <= i - shift + k < len(words) and words[i - shift + k] == w)
                    share = there / sum(known[w] for w in notice)
                    if share >= min_share:
                        labels.add(label)
                        best = max(best, share)
        yield len(words), base, ",".join(sorted(labels)), best


def test_equals_a_search_at_every_word(spark):
    rng = random.Random(12)
    phrases = [p for p, *_ in BASE_PHRASES + NOTICES] + [k for _, k, _ in NOTICES]
    texts = [None, "", "...", "mit", "License MIT License"]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(12)):
            piece = rng.choice(phrases).split()
            if rng.random() < 0.5:
                piece[rng.randrange(len(piece))] = rng.choice(["the", "license", "of", "é1"])
            words += piece[rng.randrange(3) if rng.random() < 0.3 else 0:] + ["other"] * rng.randrange(2)
        texts.append(rng.choice(["", "(", " "]) + "".join(w.upper() + rng.choice([" ", ", ", "\n"]) for w in words))
    # The key column has a name that the scan uses inside.
    docs = spark.createDataFrame(list(enumerate(texts)), "words long, text string")
    rows = {r["words"]: r for r in scan_licenses(docs, key="words").collect()}
    assert len(rows) == len(texts)
    for i, (n, base, labels, best) in enumerate(find_everywhere(texts)):
        r = rows[i]
        assert (r.n_words, r.n_base, r.labels) == (n, len(base), labels), texts[i]
        assert (r.first_word, r.last_word) == ((base[0][0], base[-1][0]) if base else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in base})) and abs(r.score - best) < 1e-9


def test_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0

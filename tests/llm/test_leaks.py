"""Word-for-word copies of benchmark items are found whatever the latent space keeps; all texts are random words."""

from __future__ import annotations

import random

from meterflow.llm import decontaminate


def test_every_verbatim_item_is_found_in_a_narrow_latent_space(spark, monkeypatch):
    rng = random.Random(21)
    items = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(15, 49))) for _ in range(400)]
    filler = [" ".join(f"w{rng.randrange(900)}" for _ in range(150)) for _ in range(800)]
    texts = [f"{a} {item} {b}" for item, a, b in zip(items, filler, filler[400:], strict=False)]
    docs = spark.createDataFrame(list(enumerate(texts + filler[:200])), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # Several sweeps, and no candidate from the latent space at all.
    monkeypatch.setattr(decontaminate, "ITEMS_PER_SWEEP", 150)
    found = decontaminate.find_leaks(docs, bench, rank=32, least_cosine=2.0)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(400)}

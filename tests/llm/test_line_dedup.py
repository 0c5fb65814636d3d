"""Boilerplate lines against a plain version, on made-up pages."""

from __future__ import annotations

import random
from collections import defaultdict

from meterflow.llm.line_dedup import drop_boilerplate_lines

DOCS = "doc_id long, source string, text string"


def plain(pages, max_ratio=0.01, prior=100):
    holders, size = defaultdict(list), defaultdict(int)
    for number, site, text in pages:
        size[site or ""] += 1
        for line in {part.strip(" ") for part in (text or "").split("\n")} - {""}:
            holders[site or "", line].append(number)

    def stays(number, site, line):
        held = holders.get((site or "", line.strip(" ")), [number])
        return len(held) - 1 <= max_ratio * (size[site or ""] + prior) or number == min(held)

    return {number: text and "\n".join(line for line in text.split("\n") if stays(number, site, line)) for number, site, text in pages}


def test_lines_equal_a_plain_version(spark):
    rng = random.Random(7)
    # Line k stands on about one page in k; a third of all pages are of one site, and some have none.
    pages = [(i, rng.choice(["big", "big", "one", "two", None, ""]),
              "\n".join(f" line {k}" if rng.random() < 0.5 else f"line {k} " for k in range(1, 150) if rng.random() < 1 / k) or None)
             for i in range(900)]
    rows = drop_boilerplate_lines(spark.createDataFrame(pages, DOCS)).collect()
    expected = plain(pages)
    assert {r.doc_id: r.text for r in rows} == expected and len(rows) == len(pages)
    assert 0 < sum(r.lines_dropped for r in rows) and any("line 1" in (t or "") for t in expected.values())


def test_small_sites_lose_their_menus_too(spark):
    pages = [(10 * size + i, f"site {size}", f"menu\nown {i}") for size in (2, 4, 5) for i in range(size)]
    rows = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert sorted(k for k, text in rows.items() if "menu" in text) == [20, 21, 40, 50]


def test_a_long_passage_on_many_pages_of_a_site_goes(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    pages = [(i, "site", f"own {i}\n{passage}" if i % 20 == 0 else f"own {i}") for i in range(1000)]
    rows = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert [i for i, text in rows.items() if passage in text] == [0]

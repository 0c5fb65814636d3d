"""URL templates against a plain recursive version.  All addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from meterflow.llm.url_filter import filter_urls

RULES = [("a.test/", "allow"), ("b.test/", "block"), ("site.test/x/y/z/good/1", "allow"), ("site.test/x/y/z/bad/1", "block")]


def judge(spark, urls, rules=None):
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules=rules).collect()
    assert len(rows) == len(urls)
    return {r.page_id: r for r in rows}


def grow(pages, branch="", at=0):
    """(template, pages) of every leaf; a page is (number, segments, label or None)."""
    def count(some):
        return len(some), sum(p[2] == "allow" for p in some), sum(p[2] is not None for p in some)

    total, allow, labels = count(pages)
    if 0 < allow < labels and labels > 4:
        for place in range(at, max(len(p[1]) for p in pages)):
            values = defaultdict(list)
            for p in pages:
                values[p[1][place] if place < len(p[1]) else None].append(p)
            kept = set()
            for value, some in values.items():
                n, a, m = count(some)
                if value is not None and n >= 0.01 * total and 0 < m < labels:
                    share = allow / labels
                    chance = share * (1 - share) * (1 / m + 1 / (labels - m))
                    if (a / m - (allow - a) / (labels - m)) ** 2 > 4 * chance:
                        kept.add(value)
            if kept:
                parts = defaultdict(list)
                for value, some in values.items():
                    parts[value if value in kept else "*"] += some
                return [leaf for token, some in parts.items()
                        for leaf in grow(some, branch + "/*" * (place - at) + "/" + token, place + 1)]
    return [(branch + "/**", pages)]


def test_templates_equal_a_recursive_version(spark):
    rng = random.Random(4)
    names = ["en", "de", "shop", "blog", "tag"]
    urls = [f"http://{rng.choice(['one', 'two'])}.test/" + "/".join(rng.choice(names) for _ in range(rng.randrange(1, 6))) for _ in range(500)]
    rules = [("test/de/", "block"), ("test/en/shop", "allow"), ("test/en/blog", "block"), ("test/tag/en", "allow"), ("test/shop/tag/de", "allow")]
    found = judge(spark, urls, rules)
    for host in ("one.test", "two.test"):
        pages = [(i, re.sub("^/", "", r.path).split("/"), r.rule and r.verdict) for i, r in found.items() if r.host == host]
        leaves = grow(pages)
        assert len(leaves) > 3
        for template, some in leaves:
            assert {found[i].template for i, *_ in some} == {template}


def test_areas_far_down_a_path_are_told_apart(spark):
    urls = [f"http://site.test/x/y/z/{area}/{n}" for area in ("good", "bad") for n in [*range(10, 20), *range(20, 40)]]
    found = judge(spark, urls, RULES)
    assert [found[i].verdict for i in range(60)] == ["allow"] * 30 + ["block"] * 30
    assert found[29].rule is None and found[29].template == "/*/*/*/good/**"


def test_odd_addresses(spark):
    long = "http://a.test/" + "/".join("s" * 3 for _ in range(3000))
    urls = [None, "", "no address", "http://", long, long, "http://b.test/" + "x" * 100_000, "http://b.test//", "http://c.test/*/**"] * 3
    found = judge(spark, urls, RULES)
    assert [found[i].verdict for i in (4, 5, 6, 7)] == ["allow", "allow", "block", "block"]
    assert all(r.verdict in ("allow", "block") and r.template for r in found.values())
    assert judge(spark, [], RULES) == {}

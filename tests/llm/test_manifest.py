"""The Merkle manifest against a direct computation of the same digests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meterflow.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def root_and_proofs(leaves):
    """Root of one tree and, for each leaf, its siblings in order."""
    nodes, below, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            run = range(i - i % 8, min(i - i % 8 + 8, len(nodes)))
            for m in members:
                proofs[m] += [nodes[j] for j in run if j != i]
        below = [sum(below[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = (members, *root_and_proofs([leaf(r) for r in members]))
    top, crowns = root_and_proofs([trees[lang][1] for lang in langs])
    return sorted((leaf(r), trees[lang][1], top, digest(proof + crown))
                  for lang, crown in zip(langs, crowns, strict=True)
                  for r, proof in zip(trees[lang][0], trees[lang][2], strict=True))


def audit(spark, rows):
    """Every third row lost its capital letters since it was recorded."""
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", F.lit(1)).withColumn("at", F.lit("x"))
    now = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    return manifest.audit_rows(df, "doc_id", "lang", manifest.row_digest(*COLUMNS), manifest.row_digest("doc_id", "lang", now))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "": 1}, {"en": 4700, None: 513, "de": 512, "fr": 1, "é": 65}])
def test_equals_direct_computation(spark, sizes):
    rng = random.Random(1)
    rows = [(i * 7, lang, rng.choice([None, "", "Text", "text", "Ünï 😀 " * 9, "Long " * 2000])) for lang, n in sizes.items() for i in range(n)]
    found = audit(spark, rows).select("*", F.sha2(F.concat_ws("", "proof"), 256).alias("proofs")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proofs) for r in found) == expected(rows)
    texts = {(r[0], leaf(r)): r[2] for r in rows}
    for r in found:
        text = texts[r.doc_id, r.leaf]
        assert r.verified == (r.folded_root == r.root) == (r.doc_id % 3 != 0 or text is None or text == text.lower())


def test_repeated_and_missing_keys(spark):
    rows = [(5, "en", "Same")] * 40 + [(5, "en", "other"), (None, "en", "A"), (None, None, None)]
    found = audit(spark, rows).select("*", F.sha2(F.concat_ws("", "proof"), 256).alias("proofs")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proofs) for r in found) == expected(rows)


def test_empty_table(spark):
    assert audit(spark, []).collect() == []


def test_a_version_shares_all_nodes_off_its_path():
    top, height = manifest.grow([str(i) for i in range(100)], True)
    version = manifest.with_leaf(top, height, 70, "new")
    shared = [a is b for a, b in zip(top.children, version.children, strict=True)]
    assert shared == [True, False] and sum(a is not b for a, b in zip(top.children[1].children, version.children[1].children, strict=True)) == 1

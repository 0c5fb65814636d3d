"""The scanning BPE codec against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random
import sys
from base64 import b64decode

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from meterflow.llm import scan_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(scan_bpe.default_ranks(), "rb") as file:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def strange_texts(seed, n, length=40):
    """Made-up texts that are dense in apostrophes, blanks and changes of character class."""
    rng = random.Random(seed)
    letters = ["'", "'", "'", " ", " ", "\n", "　", "\x85", *"strevlmdaSTé1٣.-", "'ll", "'re", "😀", "\x00", "\x1c", "ß", "中"]
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(length))) for _ in range(n)]


def test_tokens_equal_the_library(spark, library):
    texts = [None, "", " ", "   ", "a  ", "it's 'tis ''s 'r 're' 'rell I'll", "x" * 100_000, " " * 5000 + "a", "<|endoftext|>",
             "same", "same", "word " * 60_000, *strange_texts(1, 3000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = scan_bpe.encode_texts(docs, scan_bpe.default_ranks())
    found = {r.doc_id: r for r in scan_bpe.decode_tokens(encoded, scan_bpe.default_ranks()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert list(found[i].token_ids) == library.encode_ordinary(text or ""), repr(text)[:80]
        assert bytes(found[i].decoded) == (text or "").encode()
    assert scan_bpe.encode_texts(docs.limit(0), scan_bpe.default_ranks()).count() == 0


def test_any_span_of_tokens_is_decoded(spark):
    text = "Größe 😀 isn't 123 everything"
    encoded = scan_bpe.encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), scan_bpe.default_ranks())
    whole = encoded.first()
    span = encoded.select("doc_id", *(F.slice(c, 3, 4).alias(c) for c in ("token_ids", "token_ends")))
    part = bytes(scan_bpe.decode_tokens(span, scan_bpe.default_ranks()).first().decoded)
    assert part == text.encode()[whole.token_ends[1]:whole.token_ends[5]]
    nothing = span.select("doc_id", *(F.lit(None).cast("array<int>").alias(c) for c in ("token_ids", "token_ends")))
    assert bytes(scan_bpe.decode_tokens(nothing, scan_bpe.default_ranks()).first().decoded) == b""


def test_scan_equals_one_step_at_a_time():
    classes = np.random.default_rng(2).integers(0, 11, 5000).astype(np.uint8)
    for n in (1, 255, 256, 257, 5000):
        state, states = scan_bpe.FRESH, []
        for c in classes[:n]:
            state = scan_bpe.AFTER[c, state]
            states.append(state)
        assert scan_bpe.scan_states(classes[:n]).tolist() == states


def test_classes_of_characters_equal_the_library():
    classes = scan_bpe.character_classes()
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for pattern, own in ((r"\p{L}", scan_bpe.LETTERS), (r"\p{N}", (scan_bpe.NUMBER,)), (r"\s", (scan_bpe.SPACE, scan_bpe.BLANK))):
        single = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matched = single.decode(single.encode_ordinary("".join(characters)))
        assert set(matched) == {c for c in characters if classes[ord(c)] in own}


def test_pieces_merged_side_by_side_equal_those_merged_alone():
    codec = scan_bpe.RankCodec(scan_bpe.default_ranks())
    pieces = {p for text in strange_texts(3, 2000, 70) for p in text.split() if p} | {"the", " everything", "a" * 63, "a" * 64, "ab" * 40}
    codec.learn(pieces)
    assert {p: np.frombuffer(t, np.int32).tolist() for p, t in codec.known.items()} == {p: codec.merge(p.encode()) for p in pieces}
    # An empty table of pairs still answers: no two single bytes form a token.
    alone = scan_bpe.PairRanks({bytes([b]): b for b in range(256)})
    assert alone(np.array([1, 2]), np.array([3, 4])).tolist() == [scan_bpe.NO_RANK] * 2

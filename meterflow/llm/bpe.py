"""Byte-level BPE encoding and decoding of text columns.

A text is cut at special tokens and then into pieces by the tokenizer's split
pattern.  Within a piece, the pairs of neighbouring tokens are the leaves of a
segment tree that keeps the smallest (merge rank, position).  The root is the
leftmost pair of lowest rank; merging it changes three leaves, each in
logarithmic time, until no pair can be merged.  Short pieces of equal tree size
are merged together as numpy rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import map_batches

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces up to this many bytes are merged in numpy, many at a time.
BATCH_BYTES = 128
# Encoded pieces that a Python worker remembers before it starts afresh.
REMEMBERED = 150_000
# Text of this many characters is encoded at a time.
CHUNK_CHARS = 500_000
NO_PAIR = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        size = max([*vocab.values(), *special.values()]) + 1
        spelled = [b""] * size
        for token, i in vocab.items():
            if token not in special:
                spelled[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            spelled[i] = token.encode()
        self.lengths = np.array([len(x) for x in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys, self.pair_ranks = size, keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank_of = dict(zip(keys.tolist(), range(len(pairs)), strict=True))
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each token pair, -1 where the pair can't be merged; token -1 stands for none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], -1)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        rows = np.arange(n)
        # Column 0 and the last one are empty borders, so every token has neighbours.
        tokens = np.full((n, width + 2), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        tokens[:, 1:-1][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(width + 2) + 1, width + 1), (n, 1))
        before = np.tile(np.maximum(np.arange(width + 2) - 1, 0), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)

        def leaf(row: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self._ranks(tokens[row, at], tokens[row, after[row, at]])
            return np.where(rank >= 0, rank * width + at - 1, NO_PAIR)

        every, column = np.repeat(rows, width), np.tile(np.arange(1, width + 1), n)
        tree[:, width:] = leaf(every, column).reshape(n, width)
        for level in range(width.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        live = rows[tree[:, 1] != NO_PAIR]
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            at = at + 1
            gone = after[live, at]
            tokens[live, at] = self.merged[rank]
            tokens[live, gone] = -1
            beyond = after[live, gone]
            after[live, at] = beyond
            before[live, beyond] = at
            previous = before[live, at]
            # A border has no leaf; the merged token's own leaf is written again instead.
            previous = np.where(previous == 0, at, previous)
            for column, value in ((gone, np.full(len(live), NO_PAIR)), (at, leaf(live, at)), (previous, leaf(live, previous))):
                node = column - 1 + width
                tree[live, node] = value
                while node[0] > 1:
                    node = node >> 1
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] != NO_PAIR]
        kept = tokens >= 0
        ends = np.cumsum(kept.sum(1)) * 4
        flat = tokens[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, piece: bytes) -> bytes:
        """Token ids of one long piece: the same tree in lists, which for a single row are faster than numpy."""
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, width, none = len(tokens), 1 << (len(tokens) - 1).bit_length(), int(NO_PAIR)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        merged = self.merged

        def leaf(at: int) -> int:
            right = after[at]
            rank = self.rank_of.get(tokens[at] * self.size + tokens[right]) if right < n else None
            return none if rank is None else rank * width + at

        tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                smallest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == smallest:
                    break
                tree[node] = smallest

        while tree[1] != none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            tokens[at], tokens[gone] = int(merged[rank]), -1
            after[at] = after[gone]
            if after[gone] < n:
                before[after[gone]] = at
            put(gone, none)
            put(at, leaf(at))
            if before[at] >= 0:
                put(before[at], leaf(before[at]))
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces and remember them, those of equal tree size together."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > BATCH_BYTES:
                self.known[piece] = self._merge_long(raw)
            else:
                by_width.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for width, group in by_width.items():
            step = max(1, 500_000 // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                self.known.update(zip((p for p, _ in part), self._merge_rows([r for _, r in part], width), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        special = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        cut = [[p for part in (self.cut.split(text) if self.cut else [text])
                for p in ([part] if part in special else SPLIT.findall(part))] for text in texts]
        self.known.update(special)
        known = self.known
        self._learn({p for pieces in cut for p in pieces if p not in known})
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; bytes that form no character become U+FFFD."""
        ids, parts = np.frombuffer(packed, "<u4"), []
        for i in range(0, len(ids), 1_000_000):
            part = ids[i:i + 1_000_000]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            at = np.repeat(self.starts[part] - (ends - lengths), lengths)
            parts.append(self.bytes[at + np.arange(len(at))].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about CHUNK_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encoded(codec: BytePairCodec, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Keys and packed tokens of the texts in ``batches``, some at a time."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in _chunks(texts):
            yield batch.column(0).slice(a, b - a), codec.encode(texts[a:b])
    # The worker goes on to other tasks, which need the memory more than the next one needs these pieces.
    codec.known.clear()


def _keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each row: ``key`` and ``token_ids``, packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is a path that every executor can open.  A null or empty text
    has no tokens.  Repeated keys and texts give one row each; other columns
    are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _encoded(_codec(tokenizer), batches):
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary())], names=[key, "token_ids"])

    return _keyed_texts(docs, key, text).transform(
        map_batches, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids binary")


def decode_tokens(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Text of each row's ``token_ids``: ``key``, ``token_ids`` and ``text``.  Null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            texts = pa.array([codec.decode(x or b"") for x in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[key, "token_ids", "text"])

    return encoded.select(key, "token_ids").transform(
        map_batches, run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, token_ids binary, text string")


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of :func:`decode_tokens` over :func:`encode_texts`.

    One Python worker a task does both, so the vocabulary is held once instead of twice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for keys, ids in _encoded(codec, batches):
            texts = pa.array([codec.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([keys, pa.array(ids, pa.binary()), texts], names=[key, "token_ids", "text"])

    return _keyed_texts(docs, key, text).transform(
        map_batches, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids binary, text string")

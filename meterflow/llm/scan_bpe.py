"""Byte-level BPE by merge ranks, with the text cut into pieces by array operations instead of a pattern.

Every character is a class (letter, number, blank, apostrophe, other), and every class
is a function from the state before a character to the state after it.  Functions can be
composed in any grouping, so the states of a whole batch of texts come from one scan over
arrays.  Where a state meets a class decides where a piece begins: a run of letters,
numbers or other characters with the space before it, a contraction such as ``'ll``, or
the blanks that are left over.

Each different piece is merged once and then remembered.  New pieces of one length are
merged side by side, each step joining one pair in every piece.  Tokens come with the byte
at which each one ends, so any span of them can be decoded or found in the text.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import map_batches

# Classes of characters.  Letters that can stand in a contraction have their own.
END, SPACE, BLANK, LETTER, STMD, RV, E, L, NUMBER, APOSTROPHE, OTHER = range(11)
LETTERS = (LETTER, STMD, RV, E, L)
# States: what the last character was.  QUOTE is an apostrophe that begins a piece; after it,
# NEEDS_E and NEEDS_L are an unfinished 're, 've or 'll, and CONTRACTED ends a contraction.
FRESH, WORD, DIGITS, SIGNS, SPACED, BLANKED, QUOTE, NEEDS_E, NEEDS_L, CONTRACTED = STATES = range(10)
# The characters of Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers that came with Unicode 16, which rank-based tokenizers know and Python's tables may not yet.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
               (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
               (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
               (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
               (0x1E5F1, 0x1E5FA)]

# Characters that are scanned side by side.
WIDTH = 256
# Characters of text cut at a time, and encoded pieces that a Python worker remembers before it starts afresh.
CHUNK_CHARS = 2_000_000
REMEMBERED = 200_000
# Bytes of the longest pieces that are merged side by side; longer ones are rare and merged one by one.
SIDE_BY_SIDE = 1 << 6
# In place of a rank where two tokens form none; above all ranks, and with the place of a pair still an int32.
NO_RANK = 1 << 24


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    general = {"L": LETTER, "N": NUMBER}
    classes = np.array([general.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    for ranges, own in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            classes[first:last + 1] = own
    classes[WHITE_SPACE] = BLANK
    for letters, own in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        classes[[ord(c) for c in letters]] = own
    return classes


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state before it: the state after it, and whether a piece begins there."""
    after, begins = np.zeros((11, 10), np.uint8), np.zeros((11, 10), bool)
    fixed = {END: FRESH, SPACE: SPACED, BLANK: BLANKED, NUMBER: DIGITS, APOSTROPHE: QUOTE, OTHER: SIGNS} | dict.fromkeys(LETTERS, WORD)
    continues = {SPACE: (SPACED, BLANKED), BLANK: (SPACED, BLANKED), NUMBER: (DIGITS, SPACED), APOSTROPHE: (SIGNS, QUOTE, SPACED),
                 OTHER: (SIGNS, QUOTE, SPACED), END: ()} | dict.fromkeys(LETTERS, (WORD, SPACED, NEEDS_E, NEEDS_L))
    for c, state in fixed.items():
        after[c] = state
        begins[c] = [s not in continues[c] for s in STATES]
    after[APOSTROPHE, [SIGNS, QUOTE, SPACED]] = SIGNS
    after[STMD, QUOTE] = after[E, NEEDS_E] = after[L, NEEDS_L] = CONTRACTED
    begins[STMD, QUOTE] = False
    after[RV, QUOTE], after[L, QUOTE] = NEEDS_E, NEEDS_L
    return after, begins


AFTER, BEGINS = _transitions()


def scan_states(classes: np.ndarray) -> np.ndarray:
    """The state after each character, by composing the characters' functions in rows of ``WIDTH``."""
    rows = -(-len(classes) // WIDTH)
    columns = np.full(rows * WIDTH, END, np.uint8)
    columns[:len(classes)] = classes
    columns = np.ascontiguousarray(columns.reshape(rows, WIDTH).T).astype(np.intp) * len(STATES)
    step = AFTER.ravel()
    through = np.tile(np.array(STATES, np.uint8), (rows, 1))
    for column in columns:
        through = step[column[:, None] + through]
    # Row by row up to here; now each row's function takes in those of all rows before it.
    reach = 1
    while reach < rows:
        through[reach:] = np.take_along_axis(through[reach:], through[:-reach], 1)
        reach *= 2
    state = np.full(rows, FRESH, np.uint8)
    state[1:] = through[:-1, FRESH]
    states = np.empty((WIDTH, rows), np.uint8)
    for column, out in zip(columns, states, strict=True):
        state = out[:] = step[column + state]
    return states.T.ravel()[:len(classes)]


def cut(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined, where pieces begin in them (each text's end counts as one), and where each text begins."""
    joined = "\n".join([*texts, ""])
    classes = character_classes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    classes[bounds[1:] - 1] = END
    states = scan_states(classes)
    before = np.concatenate([np.array([FRESH], np.uint8), states[:-1]])
    begins = BEGINS[classes, before]
    white = (classes == SPACE) | (classes == BLANK)
    # The last blank before other text is a piece's beginning; a space takes that text with it.
    begins[:-1] |= white[:-1] & ~white[1:] & (classes[1:] != END)
    # 're, 've and 'll were cut after the apostrophe until their last letter came.
    finished = np.flatnonzero((states == CONTRACTED) & ((before == NEEDS_E) | (before == NEEDS_L)))
    begins[finished - 1] = False
    return joined, np.flatnonzero(begins), bounds


class PairRanks:
    """Ranks of the tokens that two neighbouring tokens form, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = max(ranks.values()) + 1
        found = [(ranks[token[:i]] * self.tokens + ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        keys, values = np.array(found, np.int64).reshape(-1, 2).T
        # A hash table with at least three free slots for each pair; a pair whose slot is taken goes to the next free one.
        self.bits = max(4 * len(keys), 16).bit_length()
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NO_RANK, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.tokens + right
        slots = self._slots(keys)
        there = self.keys[slots]
        hit = there == keys
        out = np.where(hit, self.values[slots], np.int32(NO_RANK))
        sought = np.flatnonzero(~hit & (there >= 0))
        slots = slots[sought]
        while len(sought):
            slots = self._next(slots)
            there = self.keys[slots]
            hit = there == keys[sought]
            out[sought[hit]] = self.values[slots[hit]]
            more = ~hit & (there >= 0)
            sought, slots = sought[more], slots[more]
        return out


class RankCodec:
    """Encoder and decoder by a file of tokens and their merge ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        spelled = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            spelled[rank] = token
        self.lengths = np.array([len(t) for t in spelled], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.known: dict[str, bytes] = {}
        self.pair_ranks = PairRanks(self.ranks)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of one piece: the neighbours that form the lowest rank are joined first, the leftmost of equal ones."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # A part is known by its first byte; ``end`` is 0 where no part begins any more.
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, i, stop = heappop(pairs)
            j = end[i]
            if not j or j == n or end[j] != stop:
                continue
            end[i], end[j] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heappush(pairs, (rank, i, end[stop]))
            if (h := before[i]) >= 0 and (rank := ranks.get(piece[h:stop])) is not None:
                heappush(pairs, (rank, h, stop))
        return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]

    def merge_side_by_side(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of pieces of one length: the numbers of pieces with equally many tokens, and a row of tokens for each."""
        at, size = np.arange(len(pieces)), len(pieces[0])
        whole = np.array([self.ranks.get(piece, -1) for piece in pieces])
        yield at[whole >= 0], whole[whole >= 0, None]
        at = at[whole < 0]
        # One row for each place, so that a step over all pieces runs along memory.
        parts = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, size)[at].T]
        ranks = self.pair_ranks(parts[:-1].ravel(), parts[1:].ravel()).reshape(size - 1, len(at))
        places = np.arange(size, dtype=np.int32)[:, None]
        while len(at) and len(ranks):
            # The lowest rank, and the leftmost place that has it.
            lowest = (ranks * np.int32(SIDE_BY_SIDE) + places[:len(ranks)]).min(0)
            best, place = lowest // SIDE_BY_SIDE, lowest % SIDE_BY_SIDE
            done = best == NO_RANK
            if done.any():
                yield at[done], parts[:, done].T
                at, parts, ranks, best, place = at[~done], parts[:, ~done], ranks[:, ~done], best[~done], place[~done]
            after = places[:len(ranks)] > place
            parts = np.where(after, parts[1:], parts[:-1])
            column = np.arange(len(at))
            parts[place, column] = best
            ranks = np.where(after[1:], ranks[1:], ranks[:-1])
            for left in (place - 1, place):
                inside = np.flatnonzero((left >= 0) & (left < len(ranks)))
                i, k = left[inside], column[inside]
                ranks[i, k] = self.pair_ranks(parts[i, k], parts[i + 1, k])
        yield at, parts.T

    def learn(self, pieces: set[str]) -> None:
        """Remember the tokens of new pieces."""
        by_size: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            spelled = piece.encode()
            if len(spelled) > SIDE_BY_SIDE:
                self.known[piece] = np.array(self.merge(spelled), np.int32).tobytes()
            else:
                names, same = by_size.setdefault(len(spelled), ([], []))
                names.append(piece)
                same.append(spelled)
        for names, same in by_size.values():
            for at, tokens in self.merge_side_by_side(same):
                packed, step = tokens.astype(np.int32).tobytes(), 4 * tokens.shape[1]
                self.known.update((names[k], packed[i * step:(i + 1) * step]) for i, k in enumerate(at.tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Tokens of each text as packed 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        joined, begins, bounds = cut(texts)
        at = begins.tolist()
        pieces = [joined[a:b] for a, b in zip(at, at[1:], strict=False)]
        known = self.known
        self.learn(set(pieces).difference(known))
        firsts = np.searchsorted(begins, bounds).tolist()
        # The last piece of a text is the mark at its end.
        return [b"".join(map(known.__getitem__, pieces[a:b - 1])) for a, b in zip(firsts, firsts[1:], strict=False)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Bytes of tokens that end at the bytes ``ends`` of their text; a span of them starts where the first one does."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        begins = ends - lengths
        total = int(ends[-1] - begins[0])
        return self.bytes[np.repeat(self.starts[ids] - begins, lengths) + np.arange(begins[0], begins[0] + total)].tobytes()


@lru_cache(maxsize=2)
def _codec(path: str) -> RankCodec:
    return RankCodec(path)


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of rows that together hold about CHUNK_CHARS characters."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_CHARS, "right")))
        yield start, stop
        start = stop


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of each row: ``key``, ``token_ids`` and ``token_ends``, the byte of the text at which each token ends.

    ``ranks`` is a rank file that every executor can open.  No text is read as a special
    token.  A null or empty text has no tokens.  Repeated keys and texts give one row
    each; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in _chunks(texts):
                packed = codec.encode(texts[a:b])
                ids, counts = np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed])
                sums = np.concatenate([[0], np.cumsum(codec.lengths[ids])])
                firsts = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), _lists(ids, counts), _lists(sums[1:] - np.repeat(sums[firsts], counts), counts)],
                    names=[key, "token_ids", "token_ends"])
        # The worker goes on to other tasks, which need the memory more than the next one needs these pieces.
        codec.known.clear()

    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(rows, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, token_ids array<int>, token_ends array<int>")


def decode_tokens(encoded: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the bytes of each row's tokens; rows can hold any span of a text's tokens.  Null tokens give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            spans = zip(batch.column(1), batch.column(2), strict=True)
            decoded = [codec.decode(ids.values.to_numpy(), ends.values.to_numpy()) if ids.is_valid and ends.is_valid else b"" for ids, ends in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[key, "token_ids", "token_ends", "decoded"])

    return map_batches(encoded.select(key, "token_ids", "token_ends"), run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, "
                                                                            "token_ids array<int>, token_ends array<int>, decoded binary")

"""Hashes of the words of a text column, computed for many texts at once with numpy.

Works on the Arrow buffers of a string column, so that no Python object is made
per word.  A word's hash is a polynomial over its bytes, taken from running
sums; A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed together: bounds the arrays of running sums.
SEGMENT = 1 << 19
# Longer words are hashed in pieces of this many bytes.
LONGEST_WORD = 1 << 16
# Bytes of text handed out at a time.
CHUNK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd value for each byte, the multiplier's powers, and their inverses modulo 2**64."""
    values = np.random.default_rng(7).integers(0, 1 << 62, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]

    def powers(base: int) -> np.ndarray:
        steps = np.full(SEGMENT + LONGEST_WORD + 1, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return values, powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: ``hashes`` in order; text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``."""

    first_row: int
    starts: np.ndarray
    hashes: np.ndarray
    prefixes: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.starts) - 1


def _pieces(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words of over LONGEST_WORD bytes into pieces of that size; also the first piece of each word."""
    pieces = -(-(ends - begins) // LONGEST_WORD)
    first = np.cumsum(pieces) - pieces
    at = np.repeat(begins, pieces) + LONGEST_WORD * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    return at, np.minimum(at + LONGEST_WORD, np.repeat(ends, pieces)), first


def _hash(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, prefixes: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of data[begins:ends], and of the first k bytes of each for k in ``prefixes``."""
    values, powers, inverses = _tables()
    out = [np.empty(len(begins), np.uint64) for _ in range(1 + len(prefixes))]
    done = 0
    while done < len(begins):
        low = begins[done]
        stop = max(done + 1, int(np.searchsorted(ends, low + SEGMENT, "right")))
        a, b = begins[done:stop] - low, ends[done:stop] - low
        sums = np.zeros(int(b[-1]) + 1, np.uint64)
        np.cumsum(values[data[low:low + b[-1]]] * powers[:b[-1]], out=sums[1:])
        for k, hashes in zip((None, *prefixes), out, strict=True):
            end = b if k is None else np.minimum(a + k, b)
            hashes[done:stop] = mixed((sums[end] - sums[a]) * inverses[a])
        done = stop
    return out


def hashed_words(column: pa.Array, separators: np.ndarray = BLANKS, prefixes: tuple[int, ...] = ()) -> Iterator[Words]:
    """Word hashes of a string column, in chunks of rows of about CHUNK_BYTES; a null has no words."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[row:stop + 1] - offsets[row]
        part = data[offsets[row]:offsets[stop]]
        inside = np.zeros(len(part) + 1, bool)
        np.logical_not(separators[part], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = bounds[:-1][np.diff(bounds) > 0]
        begins[firsts] = inside[firsts]
        after = np.zeros(len(part) + 1, bool)
        after[1:] = inside[:-1] & ~inside[1:]
        after[firsts] |= (firsts > 0) & inside[firsts - 1]
        words, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(after)
        if len(words) and (ends - words).max() > LONGEST_WORD:
            a, b, first = _pieces(words, ends)
            hashes, *heads = _hash(part, a, b, prefixes)
            several = np.diff(first, append=len(a)) > 1
            heads = [h[first] for h in heads]
            joined = np.add.reduceat(mixed(hashes + (a - np.repeat(words, np.diff(first, append=len(a)))).astype(np.uint64)), first)
            hashes = np.where(several, joined, hashes[first])
        else:
            hashes, *heads = _hash(part, words, ends, prefixes)
        yield Words(row, np.searchsorted(words, bounds), hashes, heads)
        row = stop

"""Find benchmark passages in a corpus by latent semantic retrieval.

Texts are cut into passages and described by the TF-IDF of the benchmark's
telling words.  A randomised singular value decomposition over all passages,
summed up by Spark, gives the latent space in which windows of every text are
compared with the benchmark.  A window that holds an item's two rarest words is a
candidate as well, so that no word-for-word copy depends on the latent space.
Candidates are confirmed word by word: by their longest common subsequence and,
for paraphrases, by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import map_batches, stored
from meterflow.llm.words import PUNCTUATION, hashed_words

WINDOW, STRIDE = 64, 32
# Longer items are searched in parts of at most this many words.
PART_WORDS = 48
# Benchmark items compared in one sweep over the corpus, give or take a few.
ITEMS_PER_SWEEP = 5000
# Latent dimensions summed in one row.
LANES = 32
SLOTS = 1 << 20


@dataclass
class Benchmark:
    """Items of one sweep: their parts as word ids from 1, each part's item and how many words its answer has."""

    vocabulary: np.ndarray
    parts: list[np.ndarray]
    items: list[int]
    answers: list[int]


def _benchmark(rows: pa.Table, answer_words: int) -> Benchmark:
    texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    words = [chunk.hashes[a:b] for chunk in hashed_words(texts, PUNCTUATION)
             for a, b in zip(chunk.starts[:-1], chunk.starts[1:], strict=True)]
    vocabulary = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    parts, items, answers = [], [], []
    for item, w in zip(rows.column("item").to_pylist(), words, strict=True):
        ids = np.searchsorted(vocabulary, w) + 1
        count = -(-len(ids) // PART_WORDS)
        for k, part in enumerate(np.array_split(ids, count) if count else []):
            parts.append(part)
            items.append(item)
            answers.append(min(answer_words, len(part)) if k == count - 1 else 0)
    return Benchmark(vocabulary, parts, items, answers)


def _word_ids(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """``key`` and ``words``: packed ids of the benchmark's words, 0 for any other word."""
    dtype = "<u2" if len(vocabulary) < 1 << 16 else "<u4"
    low = (vocabulary & np.uint64(SLOTS - 1)).astype(np.int64)
    maybe = np.zeros(SLOTS, bool)
    maybe[low] = True
    packed, shared = np.packbits(maybe), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value, np.unpackbits(packed).astype(bool)
        for batch in batches:
            out = []
            for chunk in hashed_words(batch.column(1), PUNCTUATION):
                ids = np.zeros(len(chunk.hashes), dtype)
                at = np.flatnonzero(known[(chunk.hashes & np.uint64(SLOTS - 1)).astype(np.int64)])
                place = np.minimum(np.searchsorted(words, chunk.hashes[at]), len(words) - 1)
                ids[at] = np.where(words[place] == chunk.hashes[at], place + 1, 0)
                out += [ids[a:b].tobytes() for a, b in zip(chunk.starts[:-1], chunk.starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=[key, "words"])

    return docs.select(F.col(key), F.col(text).alias("text")).transform(
        map_batches, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, words binary")


def _ids(batch: pa.RecordBatch, column: int, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """All packed word ids of a batch in one array, and where each row's begin."""
    values = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    width = np.dtype(dtype).itemsize
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[starts[0]:starts[-1]].tobytes() if buffer is not None else b""
    return np.frombuffer(data, dtype), (starts - starts[0]) // width


def _passages(starts: np.ndarray) -> np.ndarray:
    """Number of the passage that each word belongs to; passages don't run across texts."""
    sizes = np.diff(starts)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return (np.cumsum(counts) - counts)[owner] + (np.arange(starts[-1]) - starts[:-1][owner]) // WINDOW


def _counts(words: DataFrame, dtype: str, size: int) -> tuple[np.ndarray, int]:
    """Passages holding each word, and all passages; entry 0 of the rows counts the passages themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1, np.int64)
        for batch in batches:
            ids, starts = _ids(batch, 0, dtype)
            passage = _passages(starts)
            pairs = np.unique(passage[ids > 0] * np.int64(size + 1) + ids[ids > 0])
            found += np.bincount(pairs % (size + 1), minlength=size + 1)
            found[0] += passage[-1] + 1 if len(passage) else 0
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["word", "found"])

    rows = (words.select("words").transform(map_batches, run, "word long, found long").groupBy("word").agg(F.sum("found").alias("found"))
            .toArrow())
    found = np.zeros(size + 1, np.int64)
    found[rows.column("word").to_numpy()] = rows.column("found").to_numpy()
    return found, int(found[0])


def _gram_product(words: DataFrame, dtype: str, weight: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """AᵀA @ basis for the passage-by-word TF-IDF matrix A, whose rows have length 1."""
    spark, (size, rank) = words.sparkSession, basis.shape
    shared = spark.sparkContext.broadcast((weight.astype(np.float32), basis.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, basis = shared.value
        total = np.zeros(basis.shape)
        for batch in batches:
            ids, starts = _ids(batch, 0, dtype)
            at = np.flatnonzero(weight[ids])
            if not len(at):
                continue
            ids, passage = ids[at], np.unique(_passages(starts)[at], return_inverse=True)[1]
            w = weight[ids]
            w = w / np.sqrt(np.bincount(passage, w * w))[passage].astype(np.float32)
            first = np.flatnonzero(np.diff(passage, prepend=-1))
            y = np.add.reduceat(w[:, None] * basis[ids], first)
            order = np.argsort(ids, kind="stable")
            first = np.flatnonzero(np.diff(ids[order].astype(np.int64), prepend=-1))
            total[ids[order][first]] += np.add.reduceat(w[order, None] * y[passage[order]], first)
        rows = np.flatnonzero(total.any(1))
        for lane in range(0, basis.shape[1], LANES):
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), lane)), *(pa.array(total[rows, lane + i]) for i in range(LANES))],
                names=["word", "lane", *(f"c{i}" for i in range(LANES))])

    schema = "word long, lane long, " + ", ".join(f"c{i} double" for i in range(LANES))
    rows = (words.select("words").transform(map_batches, run, schema).groupBy("word", "lane")
            .agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(LANES))).toArrow())
    out = np.zeros((size, rank))
    word, lane = rows.column("word").to_numpy(), rows.column("lane").to_numpy()
    for i in range(LANES):
        out[word, lane + i] = rows.column(f"c{i}").to_numpy()
    return out


def latent_space(words: DataFrame, dtype: str, weight: np.ndarray, rank: int) -> np.ndarray:
    """Randomised SVD: right singular vectors over inverse singular values, scaled by the word weights."""
    draw = np.random.default_rng(5).standard_normal((len(weight), rank)) * (weight > 0)[:, None]
    basis, _ = np.linalg.qr(_gram_product(words, dtype, weight, draw))
    product = _gram_product(words, dtype, weight, basis)
    values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
    kept = values > max(values.max(), 1e-12) * 1e-9
    return (weight[:, None] * (basis @ turn[:, kept]) / np.sqrt(values[kept])).astype(np.float32)


def common_subsequence(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each pair of rows; id 0 matches nothing."""
    best = np.zeros((len(items), texts.shape[1] + 1), np.int16)
    for word in items.T:
        match = (texts == word[:, None]) & (word > 0)[:, None]
        best[:, 1:] = np.maximum(best[:, 1:], best[:, :-1] + match)
        np.maximum.accumulate(best, 1, out=best)
    return best[:, -1]


def _rarest_words(parts: list[np.ndarray], rarity: np.ndarray) -> np.ndarray:
    """The rarest and the second rarest word of each part, twice the same where it has only one; one row per rank."""
    out = np.zeros((2, len(parts)), np.int64)
    for i, part in enumerate(parts):
        words = np.unique(part)
        words = words[np.argsort(-rarity[words], kind="stable")]
        out[:, i] = words[0], words[min(1, len(words) - 1)]
    return out


def _sharing_rarest(ids: np.ndarray, rarest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a position in ``ids`` and a part whose rarest word stands there."""
    order = np.argsort(rarest[0], kind="stable")
    low, high = (np.searchsorted(rarest[0][order], ids, side) for side in ("left", "right"))
    count = high - low
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(ids)), count), order[np.repeat(low, count) + step]


def _search(ids: np.ndarray, starts: np.ndarray, weight: np.ndarray, space: np.ndarray, latent: np.ndarray,
            rarest: np.ndarray, padded: np.ndarray, sizes: np.ndarray, answers: np.ndarray, least_cosine: float, verbatim: float,
            paraphrase: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, part and similarity of every confirmed find among some texts."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(weight[ids])
    # A telling word lies in two overlapping windows, numbered by the multiple of STRIDE at which they begin.
    number = (at - starts[:-1][text[at]]) // STRIDE
    base = np.cumsum(np.diff(starts) // STRIDE + 2) - (np.diff(starts) // STRIDE + 2)
    window = np.concatenate([base[text[at]] + number + 1, base[text[at]] + number])
    word, where = np.concatenate([at, at]), np.argsort(window, kind="stable")
    window, word = window[where], word[where]
    first = np.flatnonzero(np.diff(window, prepend=-1))
    if not len(first):
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    found = []
    for i in range(0, len(first), 4096):
        part = first[i:i + 4096]
        end = first[i + 4096] if i + 4096 < len(first) else len(word)
        vectors = np.add.reduceat(space[ids[word[part[0]:end]]], part - part[0])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        row, item = np.nonzero(vectors @ latent.T >= least_cosine)
        found.append(np.stack([part[row], item], 1))

    def reach(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text of each window, and where its surroundings begin."""
        owner = text[word[row]]
        return owner, starts[:-1][owner] + (window[row] - base[owner] - 1) * STRIDE - STRIDE // 2

    at, part = _sharing_rarest(ids[word], rarest)
    at = first[np.searchsorted(first, at, "right") - 1]
    for i in range(0, len(at), 4096):
        row, p = at[i:i + 4096], part[i:i + 4096]
        owner, begin = reach(row)
        near = begin[:, None] + np.arange(WINDOW + STRIDE)
        inside = (near >= starts[:-1][owner][:, None]) & (near < starts[1:][owner][:, None])
        both = ((ids[np.clip(near, 0, len(ids) - 1)] == rarest[1][p][:, None]) & inside).any(1)
        found.append(np.stack([row[both], p[both]], 1))
    pairs = np.concatenate(found)
    row, part = np.divmod(np.unique(pairs[:, 0] * len(sizes) + pairs[:, 1]), len(sizes))
    owner, begin = reach(row)
    out = []
    for i in range(0, len(row), 2048):
        b, o, p = begin[i:i + 2048], owner[i:i + 2048], part[i:i + 2048]
        near = b[:, None] + np.arange(WINDOW + STRIDE)
        inside = (near >= starts[:-1][o][:, None]) & (near < starts[1:][o][:, None])
        near = np.where(inside, ids[np.clip(near, 0, len(ids) - 1)], 0).astype(ids.dtype)
        # No subsequence is longer than the number of the item's words that stand in the window at all.
        words = padded[p]
        there = ((words[:, :, None] == near[:, None, :]).any(2) & (words > 0)).sum(1)
        worth = there >= paraphrase * sizes[p]
        near, o, p = near[worth], o[worth], p[worth]
        share = common_subsequence(padded[p], near) / sizes[p]
        wanted = answers[p]
        likely = (share >= paraphrase) & (share < verbatim) & wanted.any(1)
        answered = np.zeros(len(p), bool)
        answered[likely] = common_subsequence(wanted[likely], near[likely]) == (wanted[likely] > 0).sum(1)
        good = (share >= verbatim) | answered
        out.append(np.stack([o[good], p[good], share[good]], 1))
    owner, part, share = np.concatenate(out).T if out else np.zeros((3, 0))
    return owner.astype(int), part.astype(int), share


def _sweep(docs: DataFrame, bench: Benchmark, key: str, text: str, rank: int, least_cosine: float, verbatim: float,
           paraphrase: float) -> DataFrame:
    spark, size = docs.sparkSession, len(bench.vocabulary)
    dtype = "<u2" if size < 1 << 16 else "<u4"
    words = stored(_word_ids(docs, key, text, bench.vocabulary))
    found, passages = _counts(words, dtype, size)
    rarity = np.log((passages + 1) / (found + 1)) + 1
    # Telling words stand in at most 0.3 % of the passages; each part has its five rarest words at least.
    telling = found <= 0.003 * passages
    for part in bench.parts:
        telling[part[np.argsort(-rarity[part], kind="stable")[:5]]] = True
    telling[0] = False
    weight = np.where(telling, rarity, 0)
    space = latent_space(words, dtype, weight, rank)
    latent = np.stack([space[p].sum(0) for p in bench.parts])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    padded = np.zeros((len(bench.parts), PART_WORDS), dtype)
    answers = np.zeros((len(bench.parts), max([1, *bench.answers])), dtype)
    for i, (part, n) in enumerate(zip(bench.parts, bench.answers, strict=True)):
        padded[i, :len(part)] = part
        answers[i, :n] = part[len(part) - n:]
    sizes = np.array([len(p) for p in bench.parts])
    rarest = _rarest_words(bench.parts, rarity)
    shared = spark.sparkContext.broadcast((weight > 0, space, latent, rarest, padded, sizes, answers, np.array(bench.items)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *tables, items = shared.value
        for batch in batches:
            ids, starts = _ids(batch, 1, dtype)
            owner, part, share = _search(ids, starts, *tables, least_cosine, verbatim, paraphrase)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), pa.array(items[part], pa.int64()), pa.array(share, pa.float64())],
                names=[key, "item_id", "similarity"])

    kind = docs.schema[key].dataType.simpleString()
    return words.transform(map_batches, run, f"`{key}` {kind}, item_id long, similarity double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", rank: int = 128, least_cosine: float = 0.25, verbatim: float = 0.8,
               paraphrase: float = 0.5, answer_words: int = 5) -> DataFrame:
    """Rows that hold a benchmark item: ``key``, ``item_id`` and ``similarity``, one row for each pair.

    An item is found where the share of its words that a window of the text
    repeats in order is at least ``verbatim``, or at least ``paraphrase`` with
    the item's answer (its last ``answer_words`` words) in order as well.  A long
    item is found if any part of it is.  Items and texts that are null or have
    no words match nothing.  Repeated rows give one result.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    leaks = spark.createDataFrame([], f"`{key}` {kind}, item_id long, similarity double")
    rows = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    rows = stored(rows.distinct())
    sweeps = -(-rows.count() // ITEMS_PER_SWEEP)
    for i in range(sweeps):
        # Only the items of one sweep are on the driver at a time.
        table = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(sweeps)) == i).toArrow()
        bench = _benchmark(table.sort_by([("item", "ascending"), ("text", "ascending")]), answer_words)
        if bench.parts:
            leaks = leaks.unionByName(_sweep(docs, bench, key, text, rank, least_cosine, verbatim, paraphrase))
    return leaks.groupBy(key, "item_id").agg(F.max("similarity").alias("similarity"))

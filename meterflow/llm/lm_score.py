"""Score texts by a masked language model: how well both sides predict each word.

Every word of the corpus is counted and belongs to a class of words about as
frequent; the most frequent words are classes of their own.  A small network,
trained in numpy on all partitions and averaged, predicts a word's class from the
two words before and the two after it.  The word within the class follows by a
series of choices between halves of the class, which weigh how often each half
occurs and how near its usual neighbourhood is to this one.  A text's score is
the sum of the conditional log-probabilities of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import map_batches, stored
from meterflow.llm.words import hashed_words

# Words that are a class of their own.
FREQUENT = 127
# Words in a class at most, so the number of classes grows with the vocabulary.
LARGEST_CLASS = 1 << 17
# Inputs: none (beyond the text's ends), the frequent words, and the others in groups by hash.
INPUTS = 256
OFFSETS = (-2, -1, 1, 2)
STATE = 16
# Parts of the hidden state that tell the words of a class apart; steps of their means and of the slopes over them.
SIDES = 8
UNIT = 127
FINE = 32
# Variance of a word's neighbourhoods, and how many sightings the class's own neighbourhood weighs in a word's.
SPREAD = 0.5
PRIOR = 40
# Passes over the corpus in training; each has its share of every text's words as targets, and together they have all.
ROUNDS = 2
# Words in a step of gradient descent.
STEP_WORDS = 1024
# Words whose hidden states, and whose class probabilities, are held at a time.
PART = 1 << 16
BATCH = 192


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (64-bit hash) and ``found`` for every distinct word of all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [chunk.hashes for chunk in hashed_words(batch.column(0))]
            words, found = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(found)], names=["word", "found"])

    return docs.select(text).transform(map_batches, run, "word long, found long").groupBy("word").agg(F.sum("found").alias("found"))


class Vocabulary:
    """All words of the corpus by rank, most frequent first, and the classes they are cut into."""

    def __init__(self, words: np.ndarray, found: np.ndarray):
        by_hash = np.argsort(words)
        self.words = words[by_hash]
        order = np.argsort(-found[by_hash], kind="stable")
        self.ranks = np.empty(len(words), np.int32)
        self.ranks[order] = np.arange(len(words), dtype=np.int32)
        # Class i has the ranks from starts[i] to starts[i + 1].
        starts = list(range(min(FREQUENT, len(words)) + 1))
        while starts[-1] < len(words):
            starts.append(min(starts[-1] + min(starts[-1] // 2, LARGEST_CLASS), len(words)))
        self.starts = np.array(starts)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def read(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and class of each word."""
        words, at = np.unique(hashes, return_inverse=True)
        ranks = self.ranks[np.searchsorted(self.words, words)].astype(np.int64)
        return ranks[at], (np.searchsorted(self.starts, ranks, "right") - 1)[at]


def input_numbers(classes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Input number of each word."""
    rare = FREQUENT + 1 + ((hashes >> np.uint64(40)) % np.uint64(INPUTS - FREQUENT - 1)).astype(np.int64)
    return np.where(classes < FREQUENT, classes + 1, rare)


def contexts(inputs: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Input numbers of the neighbours of each target, 0 beyond the ends of its text."""
    text = np.searchsorted(starts, targets, "right") - 1
    near = targets[:, None] + np.array(OFFSETS)
    inside = (near >= starts[text][:, None]) & (near < starts[text + 1][:, None])
    return np.where(inside, inputs[np.clip(near, 0, len(inputs) - 1)], 0)


def hidden_state(net: dict[str, np.ndarray], around: np.ndarray) -> np.ndarray:
    """What the network makes of each row of neighbours."""
    return np.tanh(net["hidden"] + sum(net["context"][i][around[:, i]] for i in range(len(OFFSETS))))


def predict_classes(net: dict[str, np.ndarray], state: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's class, and the probabilities of all classes."""
    # One array for all steps: getting new ones takes longer than the arithmetic.
    shares = state @ net["out"]
    shares += net["bias"]
    shares -= shares.max(1, keepdims=True)
    logs = shares[np.arange(len(classes)), classes]
    total = np.exp(shares, out=shares).sum(1)
    shares /= total[:, None]
    return logs - np.log(total), shares


def train_step(net: dict[str, np.ndarray], past: dict[str, np.ndarray], around: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One step of gradient descent with per-weight rates (Adagrad)."""
    state = hidden_state(net, around)
    _, error = predict_classes(net, state, wanted)
    error[np.arange(len(wanted)), wanted] -= 1
    error /= len(wanted)
    inner = (error @ net["out"].T) * (1 - state * state)
    context = np.empty_like(net["context"])
    for i in range(len(OFFSETS)):
        at = around[:, i, None] * STATE + np.arange(STATE)
        context[i] = np.bincount(at.ravel(), inner.ravel(), INPUTS * STATE).reshape(INPUTS, STATE)
    for name, slope in (("out", state.T @ error), ("bias", error.sum(0)), ("hidden", inner.sum(0)), ("context", context)):
        past[name] += slope * slope
        net[name] -= rate * slope / (np.sqrt(past[name]) + 1e-8)


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    """Shapes of the network's weights."""
    return {"context": (len(OFFSETS), INPUTS, STATE), "hidden": (STATE,), "out": (STATE, classes), "bias": (classes,)}


def unflatten(values: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    """Network weights from one array."""
    parts = shapes(classes)
    sizes = np.cumsum([np.prod(s) for s in parts.values()])[:-1]
    return {k: v.reshape(s).astype(np.float32) for (k, s), v in zip(parts.items(), np.split(values, sizes), strict=True)}


def round_targets(words: int, turn: int) -> np.ndarray:
    """Numbers of the words that round ``turn`` predicts; the rounds share all words among them."""
    return np.arange(turn, words, ROUNDS)


def train(docs: DataFrame, shared: Broadcast[Vocabulary], text: str = "text") -> np.ndarray:
    """Weights trained on every word of every text: each task trains on its rows, and Spark averages the results."""
    total = int(sum(np.prod(s) for s in shapes(len(shared.value)).values()))
    weights = np.random.default_rng(3).standard_normal(total) * 0.1
    for turn in range(ROUNDS):
        def run(batches: Iterator[pa.RecordBatch], start=weights.copy(), turn=turn) -> Iterator[pa.RecordBatch]:
            vocabulary = shared.value
            net = unflatten(start, len(vocabulary))
            past, seen = {k: np.full_like(v, 1e-6) for k, v in net.items()}, 0
            for batch in batches:
                for chunk in hashed_words(batch.column(0)):
                    _, classes = vocabulary.read(chunk.hashes)
                    targets = round_targets(len(classes), turn)
                    inputs = input_numbers(classes, chunk.hashes)
                    for i in range(0, len(targets), STEP_WORDS):
                        train_step(net, past, contexts(inputs, chunk.starts, targets[i:i + STEP_WORDS]), classes[targets[i:i + STEP_WORDS]], 0.05)
                    seen += len(targets)
            if seen:
                flat = np.concatenate([v.ravel() for v in net.values()]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total)), pa.array(flat * seen), pa.array(np.full(total, seen))],
                                                 names=["at", "value", "seen"])

        rows = (docs.select(text).transform(map_batches, run, "at long, value double, seen long").groupBy("at")
                .agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        weights[rows.column("at").to_numpy()] = rows.column("value").to_numpy()
    return weights


def usual_states(docs: DataFrame, shared: Broadcast[Vocabulary], weights: np.ndarray, text: str = "text") -> np.ndarray:
    """The mean hidden state around each word, by rank and in steps of 1 / UNIT, over all its places in all texts."""
    names = [f"s{i}" for i in range(SIDES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        net = unflatten(weights, len(vocabulary))
        for batch in batches:
            for chunk in hashed_words(batch.column(0)):
                ranks, classes = vocabulary.read(chunk.hashes)
                inputs, targets = input_numbers(classes, chunk.hashes), np.flatnonzero(classes >= FREQUENT)
                state = np.empty((len(targets), SIDES), np.float32)
                for i in range(0, len(targets), PART):
                    state[i:i + PART] = hidden_state(net, contexts(inputs, chunk.starts, targets[i:i + PART]))[:, :SIDES]
                words, at = np.unique(ranks[targets], return_inverse=True)
                state = np.rint(state * UNIT)
                sums = [np.bincount(at, state[:, i], len(words)).astype(np.int32) for i in range(SIDES)]
                yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int32)), pa.array(np.bincount(at, minlength=len(words)).astype(np.int32)),
                                                  *map(pa.array, sums)], names=["rank", "found", *names])

    rows = (docs.select(text).transform(map_batches, run, f"rank int, found int, {', '.join(f'{n} int' for n in names)}")
            .groupBy("rank").agg(*(F.round(F.sum(n) / F.sum("found")).cast("byte").alias(n) for n in names)).toArrow())
    means = np.zeros((len(shared.value.words), SIDES), np.int8)
    ranks = rows.column("rank").to_numpy()
    for i, name in enumerate(names):
        means[ranks, i] = rows.column(name).to_numpy()
    return means


def halvings(starts: np.ndarray, found: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the choices that lead to each word of a class, from counts and mean states by rank.

    The words of a class of ``n`` are the leaves ``n`` to ``2n - 1`` of a binary
    tree in which node ``i`` has the children ``2i`` and ``2i + 1``.  Row
    ``start + i`` gives the log-odds of the second child at node ``i``: a slope
    for each part of the hidden state, in steps of 1 / FINE, and a constant.
    """
    slopes, constants = np.zeros((len(found), SIDES), np.int8), np.zeros(len(found), np.float32)
    for start, stop in zip(starts[:-1], starts[1:], strict=True):
        size = stop - start
        if size == 1:
            continue
        count, total = np.zeros(2 * size), np.zeros((2 * size, SIDES))
        count[size:] = found[start:stop]
        total[size:] = means[start:stop] * (count[size:, None] / UNIT)
        high = size
        while high > 1:
            low = (high + 1) // 2
            count[low:high] = count[2 * low:2 * high:2] + count[2 * low + 1:2 * high:2]
            total[low:high] = total[2 * low:2 * high:2] + total[2 * low + 1:2 * high:2]
            high = low
        usual = (total + PRIOR * total[1] / count[1]) / (count[:, None] + PRIOR)
        first, second = usual[2::2], usual[3::2]
        slope = np.rint((second - first) / SPREAD * FINE).clip(-127, 127)
        slopes[start + 1:stop] = slope
        constants[start + 1:stop] = np.log(count[3::2] / count[2::2]) - (slope * (first + second)).sum(1) / (2 * FINE)
    return slopes, constants


def within_class(vocabulary: Vocabulary, choices: tuple[np.ndarray, np.ndarray], ranks: np.ndarray, classes: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Log-probability of each word within its class, given the hidden state of its neighbours."""
    logs = np.zeros(len(ranks), np.float32)
    slopes, constants = choices
    first = vocabulary.starts[classes]
    node = ranks - first + vocabulary.starts[classes + 1] - first
    at = np.flatnonzero(node > 1)
    first, node, state = first[at], node[at], state[at, :SIDES] / np.float32(FINE)
    while len(at):
        row = first + (node >> 1)
        odds = np.einsum("ij,ij->i", slopes.take(row, 0).astype(np.float32), state) + constants.take(row)
        logs[at] -= np.log1p(np.exp(np.where(node & 1, -odds, odds)))
        node >>= 1
        more = np.flatnonzero(node > 1)
        if len(more) < len(at):
            at, first, node, state = at.take(more), first.take(more), node.take(more), state.take(more, 0)
    return logs


def log_probabilities(vocabulary: Vocabulary, net: dict[str, np.ndarray], choices: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-probability of every word given its neighbours on both sides."""
    ranks, classes = vocabulary.read(hashes)
    inputs, logs = input_numbers(classes, hashes), np.empty(len(hashes))
    for i in range(0, len(hashes), PART):
        at = np.arange(i, min(i + PART, len(hashes)))
        state = hidden_state(net, contexts(inputs, starts, at))
        logs[at] = within_class(vocabulary, choices, ranks[at], classes[at], state)
        for k in range(0, len(at), BATCH):
            part = at[k:k + BATCH]
            logs[part] += predict_classes(net, state[k:k + BATCH], classes[part])[0]
    return logs


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_probability`` (summed over the words) and ``mean_log_probability`` of every row.

    The corpus counts and the network come from all rows of ``docs``.  A null or
    empty text has no words, a sum of 0 and a null mean.  Repeated rows count
    and are scored one by one.
    """
    counts = stored(count_words(docs, text)).toArrow()
    words, found = counts.column("word").to_numpy().view(np.uint64), counts.column("found").to_numpy()
    del counts
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(Vocabulary(words, found))
    weights = train(docs, shared, text)
    found = np.sort(found)[::-1]
    choices = context.broadcast(halvings(shared.value.starts, found, usual_states(docs, shared, weights, text)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        net = unflatten(weights, len(vocabulary))
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for chunk in hashed_words(batch.column(1)):
                running = np.concatenate([[0], np.cumsum(log_probabilities(vocabulary, net, choices.value, chunk.hashes, chunk.starts))])
                sizes.append(np.diff(chunk.starts))
                sums.append(np.diff(running[chunk.starts]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums))],
                                             names=[key, "n_words", "log_probability"])

    scored = docs.select(F.col(key), F.col(text).alias("text")).transform(
        map_batches, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, log_probability double")
    return scored.withColumn("mean_log_probability", F.try_divide("log_probability", "n_words"))

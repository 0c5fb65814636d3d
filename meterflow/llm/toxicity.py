"""Toxicity scores from a small bidirectional recurrent network, trained in numpy.

A word enters the network as the sum of learned vectors for the word itself and
for its first characters, so unseen endings of a known stem still count.  Two
gated recurrent layers read a window of words in both directions, attention
pools their states, and a text's score is that of its worst window.  Windows
overlap by half and cover the whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import map_batches
from meterflow.llm.words import PUNCTUATION, hashed_words

PREFIXES = (3, 4, 5, 6)
WINDOW, STRIDE = 64, 32
SLOTS = 1 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _features(words) -> np.ndarray:
    """Hashes of each word and of its first characters, told apart by kind: one row per word."""
    kinds = np.arange(1, 2 + len(PREFIXES), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.stack([words.hashes, *words.prefixes], 1) ^ kinds


@dataclass
class ToxicityModel:
    """Network weights and the features they know.

    ``keys`` are feature hashes, ``vectors`` their inputs with a zero row in
    front for unknown ones.  ``weights`` holds, per direction, input weights,
    state weights and bias, then attention, output and its bias.
    """

    keys: np.ndarray
    weights: dict[str, np.ndarray]
    slots: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.slots = np.zeros(SLOTS, np.int32)
        low = (self.keys & np.uint64(SLOTS - 1)).astype(np.int64)
        self.slots[low[::-1]] = np.arange(len(self.keys), 0, -1)

    def rows(self, features: np.ndarray) -> np.ndarray:
        """Row of ``vectors`` for each feature, 0 where it is unknown."""
        at = self.slots[(features & np.uint64(SLOTS - 1)).astype(np.int64)]
        return np.where(self.keys[np.maximum(at, 1) - 1] == features, at, 0) if len(self.keys) else at * 0

    def read(self, inputs: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction over ``inputs`` (step, window, input to the gates), and what training needs."""
        states, kept = [], []
        u = self.weights["u" + way]
        size = len(u)
        h = np.zeros((inputs.shape[1], size), np.float32)
        for x in inputs:
            g = h @ u
            gates = _sigmoid(x[:, :2 * size] + g[:, :2 * size])
            z, r = gates[:, :size], gates[:, size:]
            n = np.tanh(x[:, 2 * size:] + r * g[:, 2 * size:])
            kept.append((h, z, r, n, g[:, 2 * size:]))
            h = n + z * (h - n)
            states.append(h)
        return np.stack(states), kept

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit of each window, its attention over steps and its pooled state."""
        e = states @ self.weights["attention"]
        share = np.exp(e - e.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ self.weights["out"] + self.weights["bias"], share, pooled

    def logits(self, words_at: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Logits of windows; ``words_at`` (window, step) names rows of ``inputs``."""
        out = np.empty(len(words_at), np.float32)
        gates = [inputs @ self.weights["w" + way] + self.weights["b" + way] for way in "fb"]
        for i in range(0, len(words_at), 2048):
            at = words_at[i:i + 2048].T
            ahead, _ = self.read(gates[0][at], "f")
            back, _ = self.read(gates[1][at[::-1]], "b")
            out[i:i + 2048] = self.pool(np.concatenate([ahead, back[::-1]], 2))[0]
        return out

    def score(self, words) -> np.ndarray:
        """Probability that each text of a chunk of words is toxic."""
        found = self.rows(_features(words))
        known = np.flatnonzero(found.any(1))
        _, first, which = np.unique(words.hashes[known], return_index=True, return_inverse=True)
        inputs = np.concatenate([np.zeros((1, self.weights["vectors"].shape[1]), np.float32),
                                 self.weights["vectors"][found[known[first]]].sum(1)])
        at = np.zeros(len(words.hashes) + 1, np.int32)
        at[known] = which + 1
        owner, windows = window_rows(words.starts)
        rows = at[windows]
        # Every window without a known feature has the inputs, and so the logit, of an empty text.
        busy = rows.any(1)
        logits = np.full(len(rows), self.logits(np.zeros((1, WINDOW), np.int32), inputs)[0])
        logits[busy] = self.logits(rows[busy], inputs)
        worst = np.full(len(words), -np.inf)
        np.maximum.at(worst, owner, logits)
        return _sigmoid(worst * self.weights["scale"] + self.weights["shift"])


def window_rows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts: the text of each, and its word positions, -1 past the text's end."""
    sizes = np.diff(starts)
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (starts[:-1][owner] + step * STRIDE)[:, None] + np.arange(WINDOW)
    return owner, np.where(at < starts[1:][owner][:, None], at, -1)


def _known_features(features: np.ndarray, owner: np.ndarray, toxic: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Features whose share of texts differs clearly between the classes, and their smoothed log odds."""
    flat = features.ravel()
    order = np.lexsort((np.repeat(owner, features.shape[1]), flat))
    flat, text = flat[order], np.repeat(owner, features.shape[1])[order]
    first = np.ones(len(flat), bool)
    first[1:] = (flat[1:] != flat[:-1]) | (text[1:] != text[:-1])
    keys, which = np.unique(flat[first], return_inverse=True)
    bad = np.bincount(which, toxic[text[first]])
    good = np.bincount(which) - bad
    a, b = (bad + 2) / (toxic.sum() + 4), (good + 2) / ((1 - toxic).sum() + 4)
    odds = np.log(a / b)
    evidence = np.abs(odds) * np.sqrt(bad + good)
    best = np.argsort(-evidence)[:most]
    best = best[(evidence[best] > 4) & (np.abs(odds[best]) > 1)]
    return keys[best], odds[best]


def _gradients(model: ToxicityModel, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss; ``rows`` (window, step, feature) names rows of ``vectors``."""
    w, n = model.weights, len(rows)
    inputs = w["vectors"][rows].sum(2).transpose(1, 0, 2)
    ahead, kept_f = model.read(inputs @ w["wf"] + w["bf"], "f")
    back, kept_b = model.read(inputs[::-1] @ w["wb"] + w["bb"], "b")
    states = np.concatenate([ahead, back[::-1]], 2)
    logits, share, pooled = model.pool(states)
    error = (_sigmoid(logits) - labels) / n
    d_pooled = error[:, None] * w["out"]
    d_share = np.einsum("tbh,bh->tb", states, d_pooled)
    d_e = share * (d_share - (share * d_share).sum(0))
    d_states = share[:, :, None] * d_pooled + d_e[:, :, None] * w["attention"]
    out = {"out": pooled.T @ error, "bias": error.sum(), "attention": np.einsum("tbh,tb->h", states, d_e)}
    d_inputs = np.zeros_like(inputs)
    size = len(w["uf"])
    for way, kept, d_all, xs in (("f", kept_f, d_states[:, :, :size], inputs),
                                 ("b", kept_b, d_states[::-1, :, size:], inputs[::-1])):
        d_gates, d_u, d_h = np.empty((len(kept), n, 3 * size), np.float32), 0, 0
        for t in range(len(kept) - 1, -1, -1):
            h, z, r, new, g = kept[t]
            d_h = d_h + d_all[t]
            d_new = d_h * (1 - z) * (1 - new * new)
            step = np.concatenate([d_h * (h - new) * z * (1 - z), d_new * g * r * (1 - r), d_new], 1)
            d_gates[t] = step
            step = np.concatenate([step[:, :2 * size], d_new * r], 1)
            d_u = d_u + h.T @ step
            d_h = d_h * z + step @ w["u" + way].T
        out |= {"u" + way: d_u, "b" + way: d_gates.sum((0, 1)), "w" + way: np.einsum("tbi,tbg->ig", xs, d_gates)}
        d_inputs += (d_gates @ w["w" + way].T)[::1 if way == "f" else -1]
    d_vectors = np.zeros_like(w["vectors"])
    text, step, kind = np.nonzero(rows)
    np.add.at(d_vectors, rows[text, step, kind], d_inputs[step, text])
    return out | {"vectors": d_vectors}


def _train(model: ToxicityModel, rows: np.ndarray, labels: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Adam over shuffled batches; both classes weigh the same through equal draws."""
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    batch, steps = 256, 0
    for _ in range(epochs * max(4, len(labels) // batch)):
        steps += 1
        pick = np.concatenate([rng.choice(c, batch // 2) for c in classes if len(c)])
        for k, g in _gradients(model, rows[pick], labels[pick]).items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            model.weights[k] -= 0.01 * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)


def fit_texts(texts: pa.Array, toxic: np.ndarray, most_features: int = 20_000, size: int = 8, epochs: int = 4) -> ToxicityModel:
    """Train on labelled texts.  Without both classes, every text scores the share of toxic ones."""
    rng = np.random.default_rng(11)
    toxic = np.asarray(toxic, np.float32)
    chunks = list(hashed_words(texts, PUNCTUATION, PREFIXES))
    features = np.concatenate([_features(c) for c in chunks] or [np.zeros((0, 1 + len(PREFIXES)), np.uint64)])
    starts = np.cumsum(np.concatenate([[0], *(np.diff(c.starts) for c in chunks)])).astype(np.int64)
    keys, odds = _known_features(features, np.repeat(np.arange(len(toxic)), np.diff(starts)), toxic, most_features)

    def draw(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    vectors = 0.1 * draw(len(keys) + 1, size) * np.sqrt(len(keys) + 1, dtype=np.float32)
    vectors[1:, 0] += np.clip(odds, -4, 4) / 2
    vectors[0] = 0
    weights = {"vectors": vectors, "attention": draw(2 * size), "out": draw(2 * size), "bias": np.zeros((), np.float32),
               "scale": np.ones(()), "shift": np.zeros(())}
    weights |= {k + way: v for way in "fb" for k, v in (("w", draw(size, 3 * size)), ("u", draw(size, 3 * size)),
                                                        ("b", np.zeros(3 * size, np.float32)))}
    model = ToxicityModel(keys, weights)
    if not 0 < toxic.sum() < len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        weights |= {"out": weights["out"] * 0, "shift": np.log(share / (1 - share))}
        return model

    found = np.concatenate([model.rows(features), np.zeros((1, features.shape[1]), np.int32)])
    owner, windows = window_rows(starts)
    # A text's label belongs to its worst window: at first by summed log odds, then by the network itself.
    summed = vectors[found, 0].sum(1)[windows].sum(1)
    busy = found.any(1)[windows].any(1)
    for _ in range(2):
        order = np.lexsort((summed, owner))
        worst = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
        clean = rng.permutation(np.flatnonzero(busy & (toxic[owner] == 0)))[:len(toxic)]
        chosen = np.concatenate([worst, clean])
        _train(model, found[windows[chosen]], toxic[owner[chosen]], epochs, rng)
        rows = found[windows]
        summed = np.concatenate([_window_logits(model, rows[i:i + 4096]) for i in range(0, len(rows), 4096)])
    worst = np.full(len(toxic), -np.inf)
    np.maximum.at(worst, owner, summed)
    _calibrate(model, worst, toxic)
    return model


def _window_logits(model: ToxicityModel, rows: np.ndarray) -> np.ndarray:
    inputs = model.weights["vectors"][rows].sum(2)
    return model.logits(np.arange(rows.shape[0] * rows.shape[1]).reshape(rows.shape[:2]), inputs.reshape(-1, inputs.shape[2]))


def _calibrate(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray) -> None:
    """Shift the score so that 0.5 lies where texts of the sample are told apart best."""
    order = np.argsort(logits)
    sorted_logits, labels = logits[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    gaps = np.concatenate([[np.inf], np.diff(sorted_logits), [np.inf]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[np.argmax(np.where(np.isfinite(gaps[best]), gaps[best], -1))]
    low = sorted_logits[max(cut - 1, 0)]
    model.weights["shift"] = np.array(-(low + sorted_logits[min(cut, len(labels) - 1)]) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id",
                 most_per_class: int = 1000, most_characters: int = 5_000_000) -> ToxicityModel:
    """Train on the texts of at most ``most_per_class`` labels of each class.

    Labels are drawn in the order of their keys' hashes, so the same rows give
    the same sample.  A class takes no further text once it has
    ``most_characters``; texts are read whole, however long.  Null labels and
    texts are left out.  The sample is bounded, so one task trains on it, and
    Spark repeats that task elsewhere if its executor is lost.
    """
    rows = labels.select(F.col(key), F.col(toxic).alias("toxic")).where(F.col("toxic").isin(0, 1)).distinct()
    drawn = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64(key), key).limit(most_per_class) for k in (0, 1)]
    # A few thousand rows at most, so the texts are not shuffled to meet them.
    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .join(F.broadcast(drawn[0].unionByName(drawn[1]).withColumnRenamed(key, "key")), "key").where("text is not null"))
    earlier = Window.partitionBy("toxic").orderBy(F.xxhash64("key"), "key", "text").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum(F.length("text")).over(earlier), F.lit(0))
    sample = sample.withColumn("taken", taken).where(F.col("taken") < most_characters).select("key", "text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            rows = pa.Table.from_batches(parts).sort_by([("key", "ascending"), ("text", "ascending")])
            model = fit_texts(pa.concat_arrays(rows.column("text").chunks), rows.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((model.keys, model.weights))], pa.binary())], names=["model"])

    trained = sample.repartition(1).transform(map_batches, run, "model binary").first()
    return ToxicityModel(*pickle.loads(trained["model"])) if trained else fit_texts(pa.array([], pa.string()), np.zeros(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for toxic texts) of every row.

    Whole texts are read.  A null or empty text has the score of a window
    without any known word.  Repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [local.score(words) for words in hashed_words(batch.column(1), PUNCTUATION, PREFIXES)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())], names=[key, "score"])

    return docs.select(F.col(key), F.col(text).alias("text")).transform(
        map_batches, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``limit``."""
    shared, at = docs.sparkSession.sparkContext.broadcast((model.keys, model.weights)), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = ToxicityModel(*shared.value)
        for batch in batches:
            scores = [local.score(words) for words in hashed_words(batch.column(at), PUNCTUATION, PREFIXES)]
            yield batch.filter(pa.array(np.concatenate(scores or [np.zeros(0)]) < limit))

    return docs.transform(map_batches, run, docs.schema)

"""Group spelling variants: words one edit apart, found by partition-and-enumerate signatures.

A word's letters are a set of (letter, how many of it so far), a binary vector.  One
replaced letter changes two entries of it, one inserted or deleted letter changes one.
With the letters dealt into parts, two such words are equal in all parts but two (or
one).  So every word writes one signature for each choice of parts to leave out, and near
words share a signature whatever the edit.

An edit also leaves one half of the word as it was, so the signature takes in a half too:
words of the same letters in another order rarely meet.  What meets is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import broadcast_if_small, map_batches, stored
from meterflow.llm.words import mixed

# Frequent letters first, so that dealing them out in turn fills the parts alike.
BY_FREQUENCY = "enatiohrsludcgbfmzwqyvpxkj"
PARTS = 4
# Kinds of signatures: for words of equal length, and for the shorter and the longer of two words.
EQUAL, SHORTER, LONGER = range(3)


def text_words(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 7) -> DataFrame:
    """``key`` and ``word`` for every run of at least ``shortest`` Latin letters in the whole texts, A-Z in lower case.

    A null or empty text has no words.
    """
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(key), F.explode(runs).alias("word"))


def _letter_sums(points: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word and part, the sum of a hash for each of its letters there: equal for equal multisets."""
    places = np.array([BY_FREQUENCY.find(chr(c)) if c < 128 else -1 for c in range(128)])
    common = points < 128
    part = np.where(common, places[np.where(common, points, 0)], points) % PARTS
    hashes = mixed(points.astype(np.uint64) + np.uint64(1 << 32))
    return np.stack([np.add.reduceat(np.where(part == p, hashes, np.uint64(0)), firsts) for p in range(PARTS)], 1)


def _half_hashes(points: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the two halves of each word, as they are in a word with ``shorter`` letters less.

    The first half has half of the shorter word's letters, the second the rest of them,
    counted from the end.
    """
    base = lengths - shorter
    at = np.arange(len(points)) - np.repeat(firsts, lengths)
    front, back = np.repeat(base // 2, lengths), np.repeat(lengths - (base - base // 2), lengths)
    spread = points.astype(np.uint64)
    first = np.where(at < front, mixed(spread + (at.astype(np.uint64) << np.uint64(24))), np.uint64(0))
    last = np.where(at >= back, mixed(spread + ((at - back + 1).astype(np.uint64) << np.uint64(44))), np.uint64(0))
    length = mixed(base.astype(np.uint64))
    return np.add.reduceat(first, firsts) + length, np.add.reduceat(last, firsts) + length


def signatures(words: DataFrame) -> DataFrame:
    """``kind``, ``signature``, ``word`` and ``n`` for each way in which a word can meet a near one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            if not texts:
                continue
            points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
            lengths = np.array([len(t) for t in texts])
            firsts = np.cumsum(lengths) - lengths
            sums = _letter_sums(points, firsts, lengths)
            total = sums.sum(1)
            for kind, changed, shorter in ((EQUAL, 2, 0), (SHORTER, 1, 0), (LONGER, 1, 1)):
                for half, rest in enumerate(_half_hashes(points, firsts, lengths, shorter)):
                    for left_out in combinations(range(PARTS), changed):
                        choice = np.uint64(sum(1 << p for p in left_out) * 2 + half)
                        kept = total - sums[:, left_out].sum(1)
                        signature = mixed(kept + mixed(rest + choice)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(texts), kind), pa.int32()), pa.array(signature), *batch.columns],
                            names=["kind", "signature", "word", "n"])

    return map_batches(words.select("word", "n"), run, "kind int, signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct words (``word``, ``n``) one edit apart, in both directions.

    Complete for words of two or more letters.
    """
    signed = stored(signatures(words))

    def meet(kind: int, other: int, once: str) -> DataFrame:
        x, y = (signed.where(f"kind = {k}").alias(side) for k, side in ((kind, "x"), (other, "y")))
        near = (F.col("x.signature") == F.col("y.signature")) & F.expr(once) & (F.levenshtein("x.word", "y.word", 1) == 1)
        return x.join(y, near).select(*(F.col(c).alias(name) for c, name in (("x.word", "a"), ("x.n", "an"), ("y.word", "b"), ("y.n", "bn"))))

    pairs = meet(EQUAL, EQUAL, "x.word < y.word").union(meet(SHORTER, LONGER, "true")).distinct()
    ways = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("bn").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("an").alias("near_n")))
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of its forms, for every word that has a form.

    Each round doubles the steps taken.  A form is many times as frequent as its word, so
    a chain has few steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(broadcast_if_small(further.select("root")), "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(broadcast_if_small(further), "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each distinct ``word`` with the more frequent spelling that it is probably a variant of.

    ``words`` has one row for every occurrence.  Words of at least ``shortest`` letters that
    occur ``least`` times or more are compared.  Two words are near if one inserted,
    deleted or replaced letter makes one from the other.  A word's ``form`` is its most
    frequent near word (the smallest of equally frequent ones) if that occurs at least
    ``ratio`` times as often; ``root`` follows the forms to the last one and is the word
    itself where it has none.  Also returned: ``n`` occurrences, ``n_near`` near words and
    ``form_n``.  Null words are left out; without words there are no rows.
    """
    counted = stored(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(f"n >= {least}"))
    best = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = -F.col("best.order")
    found = stored(counted.join(best, "word", "left").withColumn("is_variant", F.coalesce(form_n >= ratio * F.col("n"), F.lit(False)))
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_variant"), F.col("best.near")).alias("form"),
                           F.when(F.col("is_variant"), form_n).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(broadcast_if_small(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Link texts whose sets of word n-grams are similar, by a grouped prefix join.

All sets are sorted in one order, rare n-grams first.  Two similar sets then share
one of their first n-grams, their prefix.  Texts of equal size and prefix form a
group, which enters the join once.  Since only the components of linked texts are
wanted, a first round compares each group with the most central one it shares an
n-gram with; the second compares whatever pairs are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import map_batches, rows_with_ids, stored
from meterflow.llm.words import Words, hashed_words, mixed

# N-grams are ordered by how many texts have one of the same group, then by hash.  The
# more groups, the better a rare n-gram is told from one that many texts share.  The
# order does not change the result.  Counts are added up in slices, and kept as their
# logarithm in a byte each, 4 MB in all.
GROUPS = 1 << 22
SLICE = 1 << 16
# Bits of a set's sketch, in 64-bit numbers.
SKETCH = 1024


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, as sorted hashes; a shorter text is one n-gram, an empty one has none."""
    h = words.hashes
    rolled = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for i in range(n):
        rolled = mixed(rolled + h[i:i + len(rolled)])
    for a, b in zip(words.starts[:-1], words.starts[1:], strict=True):
        if b - a >= n:
            yield np.unique(rolled[a:b - n + 1])
        elif b > a:
            whole = np.uint64(b - a)[None]
            for i in range(a, b):
                whole = mixed(whole + h[i:i + 1])
            yield whole
        else:
            yield h[:0]


def _group_counts(docs: DataFrame, n: int) -> np.ndarray:
    """How many texts have an n-gram of each group, over all texts, as eight times the binary logarithm.

    Every task counts for itself and hands its counts on in slices, which are added up as they arrive.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(GROUPS, np.uint32)
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                np.add.at(found, (np.concatenate([*shingle_sets(words, n)]) % np.uint64(GROUPS)).astype(np.int64), np.uint32(1))
        for i, part in enumerate(np.minimum(found, 255).astype(np.uint8).reshape(-1, SLICE)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([part.tobytes()])], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[i] = sums.get(i, 0) + np.frombuffer(part.as_buffer(), np.uint8).astype(np.int64)
        packed = [np.minimum(8 * np.log2(s + 1), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array(packed, pa.binary())], names=["slice", "counts"])

    schema = "slice long, counts binary"
    rows = docs.select("text").transform(map_batches, count, schema).repartition("slice").transform(map_batches, add, schema)
    counts = np.zeros((GROUPS // SLICE, SLICE), np.uint8)
    for i, part in rows.collect():
        counts[i] = np.frombuffer(part, np.uint8)
    return counts.ravel()


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)))


def _prefixes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id``, ``size``, two checksums of the set (``f1``, ``f2``), its ``sketch`` and its ``prefix`` for every text.

    Every n-gram flips one bit of the sketch, so two sketches differ in no more
    bits than the sets do in n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_group_counts(docs, n))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            sizes, sums, sketches, prefixes = [], [], [], []
            for words in hashed_words(batch.column(1)):
                for s in shingle_sets(words, n):
                    # A similar set shares at least this part of it, so one of the n-grams before the rest.
                    length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    rank = counts[(s % np.uint64(GROUPS)).astype(np.int64)]
                    sizes.append(len(s))
                    sums.append((s.sum(), mixed(s).sum()))
                    odd = np.bincount((s >> np.uint64(20)).astype(np.int64) % SKETCH, minlength=SKETCH) & 1
                    sketches.append(np.packbits(odd.astype(bool)).view(np.uint64))
                    prefixes.append(s[np.argsort(rank, kind="stable")[:length]])
            f1, f2 = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(f1), pa.array(f2), _lists(sketches), _lists(prefixes)],
                names=["id", "size", "f1", "f2", "sketch", "prefix"])

    return docs.select("id", "text").transform(map_batches, run, "id long, size long, f1 long, f2 long, sketch array<long>, prefix array<long>")


def _sketches_allow(sizes: list[Column], sketches: list[Column], percent: int) -> Column:
    """Whether two sets can be similar by their sizes and sketches, which differ in no more bits than the sets do in n-grams."""
    differ = sum((F.bit_count(F.get(sketches[0], F.lit(i)).bitwiseXOR(F.get(sketches[1], F.lit(i)))) for i in range(SKETCH // 64)), F.lit(0))
    # With size sum s and difference d, the sets share (s - d) / 2 n-grams and unite to (s + d) / 2.
    total = sizes[0] + sizes[1]
    return 100 * (total - differ) >= percent * (total + differ)


def _similar(docs: DataFrame, texts: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) of texts that are similar, from their whole sets.

    Only pairs whose sketches allow it have their sets compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for words in hashed_words(batch.column(1)) for s in shingle_sets(words, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], names=["id", "grams"])

    x, y = (texts.select(F.col("id").alias(i), F.col("size").alias(i + "_size"), F.col("sketch").alias(i + "_sketch")) for i in "ab")
    alike = _sketches_allow([F.col(i + "_size") for i in "ab"], [F.col(i + "_sketch") for i in "ab"], percent)
    pairs = stored(pairs.join(x, "a").join(y, "b").where(alike).select("a", "b").distinct())
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = stored(rows_with_ids(docs.select("id", "text"), ids, "id").transform(map_batches, run, "id long, grams array<long>"))
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return stored(both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _may_link(common: Column, x: tuple[Column, Column], y: tuple[Column, Column], percent: int) -> Column:
    """Whether two sets can be similar: ``common`` bounds what they share up to a position, (size, position) of each."""
    most = common + F.least(x[0] - x[1], y[0] - y[1])
    return (most * (100 + percent) >= percent * (x[0] + y[0])) & (100 * F.least(x[0], y[0]) >= percent * F.greatest(x[0], y[0]))


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Words are runs without blanks, A-Z in lower case; a text's set holds its
    distinct word ``n``-grams, or its whole word sequence if that is shorter.
    Two texts link where the sets share at least ``percent`` of their union.
    ``component_id`` is the smallest key reachable by links.  A null or empty
    text has no n-grams and links with nothing.  Rows that share a key count as
    one document; rows without a key are returned without a component.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts = stored(_prefixes(docs, n, percent))
    named = texts.where("size > 0 and id is not null")

    # Equal sets are one member, known by its smallest id; members of equal size and prefix are one group.
    members = named.groupBy("size", "f1", "f2").agg(F.min("id").alias("member"), F.min(F.xxhash64("prefix")).alias("head"))
    members = stored(members)
    groups = members.groupBy("size", "head").agg(F.min("member").alias("group"))
    grouped = stored(members.join(groups, ["size", "head"]).select("member", "group"))
    leaders = stored(groups.select(F.col("group").alias("id")).distinct())
    # Most n-grams stand in one prefix only, so the first shuffle carries nothing but the n-grams.
    postings = (rows_with_ids(named, leaders, "id")
                .select(F.col("id").alias("group"), "size", F.posexplode("prefix").alias("at", "gram"))
                .select("gram", "group", (F.shiftleft("size", 32) + F.col("at") + 1).alias("size_at")))
    repeated = postings.groupBy("gram").count().where("count > 1").select("gram")
    met = stored(postings.join(repeated, "gram", "left_semi")
                 .select("gram", "group", F.shiftright("size_at", 32).alias("size"), F.col("size_at").bitwiseAND((1 << 32) - 1).alias("at")))
    # The most central group of an n-gram has the fewest rarer n-grams, which are mostly its own, before it.
    central = met.groupBy("gram").agg(F.min(F.struct("at", "group", "size")).alias("centre"))
    in_order = Window.partitionBy("group").orderBy("at")
    # ``nth`` counts the n-grams up to this one that any other group has in its prefix.
    shared = stored(met.join(central, "gram").withColumn("nth", F.row_number().over(in_order)))

    centre = F.col("centre")
    first = (shared.where(F.col("group") != centre.group)
             .where(_may_link(F.least("nth", centre.at), (F.col("size"), F.col("at")), (centre["size"], centre.at), percent))
             .groupBy("group", centre.group.alias("centre")).count()
             .groupBy("group").agg(F.max_by("centre", F.struct("count", -F.col("centre"))).alias("b")))
    first = (grouped.join(first, "group").select(F.col("member").alias("a"), "b")
             .unionByName(grouped.where("member <> group").select(F.col("member").alias("a"), F.col("group").alias("b"))))
    links = _similar(docs, texts, first.distinct(), n, percent)

    # Second round: only pairs in different components.  A group has a component if all its members share it.
    known = connected_components(links)
    placed = stored(grouped.join(known, grouped.member == known.id, "left")
                    .select("member", "group", F.coalesce("component", "member").alias("component")))
    # A group of one text has that text's sketch, so that pairs can be told apart where they meet.
    sketches = texts.groupBy("id").agg(F.min("sketch").alias("low"), F.max("sketch").alias("high"))
    sketches = sketches.select(F.col("id").alias("group"), F.when(F.col("low") == F.col("high"), F.col("low")).alias("sketch"))
    whole = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    whole = stored(whole.join(sketches, "group").select("group", F.when(F.col("low") == F.col("high"), F.col("low")).alias("place"),
                                                        F.when(F.col("members") == 1, F.col("sketch")).alias("sketch")))
    located = (shared.join(whole, "group")
               .join(whole.select(F.col("group").alias("cg"), F.col("place").alias("centre_place")), F.col("centre.group") == F.col("cg"))
               .select("gram", "group", "size", "at", "nth", "place", "sketch",
                       F.coalesce(F.col("place") == F.col("centre_place"), F.lit(False)).alias("settled")))
    located = stored(located)
    x, y = located.where("not settled").alias("x"), located.alias("y")
    apart = ~F.coalesce(F.col("x.place") == F.col("y.place"), F.lit(False))
    once = F.col("y.settled") | (F.col("x.group") < F.col("y.group"))
    alike = F.coalesce(_sketches_allow([F.col("x.size"), F.col("y.size")], [F.col("x.sketch"), F.col("y.sketch")], percent), F.lit(True))
    met = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") != F.col("y.group")) & apart & once & _may_link(
        F.least("x.nth", "y.nth"), (F.col("x.size"), F.col("x.at")), (F.col("y.size"), F.col("y.at")), percent) & alike)
    swap = F.col("x.group") > F.col("y.group")
    sides = [F.when(swap, F.struct(*(F.col(f"{p}.{c}") for c in ("group", "size", "at")))).otherwise(
        F.struct(*(F.col(f"{q}.{c}") for c in ("group", "size", "at")))) for p, q in (("y", "x"), ("x", "y"))]
    met = (met.select(sides[0].alias("p"), sides[1].alias("q"))
           .groupBy(F.col("p.group").alias("g"), F.col("q.group").alias("h"), F.col("p.size").alias("gs"), F.col("q.size").alias("hs"))
           .agg(F.count("*").alias("common"), F.max("p.at").alias("ga"), F.max("q.at").alias("ha"))
           .where(_may_link(F.col("common"), (F.col("gs"), F.col("ga")), (F.col("hs"), F.col("ha")), percent)).select("g", "h"))
    # Members of one group that its first member did not link are compared among themselves.
    split = whole.where("place is null").select(F.col("group").alias("g"), F.col("group").alias("h"))
    left, right = (placed.select(F.col("member").alias(m), F.col("group").alias(g), F.col("component").alias(c))
                   for m, g, c in (("a", "g", "ca"), ("b", "h", "cb")))
    rest = met.unionByName(split).join(left, "g").join(right, "h").where("ca <> cb and (g <> h or a < b)").select("a", "b").distinct()
    components = connected_components(links.unionByName(_similar(docs, texts, rest, n, percent)))

    linked = (members.join(components, members.member == components.id, "left")
              .select("size", "f1", "f2", F.coalesce("component", "member").alias("component")))
    return texts.join(linked, ["size", "f1", "f2"], "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))

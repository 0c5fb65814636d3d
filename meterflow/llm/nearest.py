"""Nearest neighbours by collision counting on single random projections.

Each projection keeps a sorted array of a block's vectors.  A query's window on
every array starts narrow and is doubled (virtual rehashing) until the nearest
vectors found lie well within it.  Only vectors that share the windows of
enough projections are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

PROJECTIONS = 48
# A vector is compared once it shares this many windows with the query.
COLLISIONS = 26
QUERIES_PER_BLOCK = 2048


def _block_rows(rows: int) -> int:
    """Rows indexed together: grows with the square root of the table, within a task's memory."""
    return int(min(65_536, max(1024, 10 * math.sqrt(rows))))


def _usable(vector: Column) -> Column:
    """The vector in double precision, null unless every component is finite and one is not zero."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(wide, lambda x: x != 0), wide)


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks]
    return np.concatenate(values or [np.zeros(0)]).reshape(-1, dims)


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest rows of ``vectors`` to each query, as (query, neighbour, distance)."""
    draw = np.random.default_rng(23).standard_normal((vectors.shape[1], PROJECTIONS))
    places = vectors @ draw
    order = np.argsort(places, 0).T
    arrays = [places[o, j] for j, o in enumerate(order)]
    centres = queries @ draw
    spread = float(np.median(places.std(0))) or 1.0
    found = []
    for query, own, centre in zip(queries, query_ids, centres, strict=True):
        width, done = spread / 8, np.zeros(len(ids), bool)
        done[ids == own] = True
        left = len(ids) - int(done.sum())
        near, distance = np.zeros(0, int), np.zeros(0)
        while left:
            hits = np.concatenate([o[a.searchsorted(c - width):a.searchsorted(c + width, "right")]
                                   for o, a, c in zip(order, arrays, centre, strict=True)])
            new = np.flatnonzero((np.bincount(hits, minlength=len(ids)) >= COLLISIONS) & ~done)
            if len(hits) == PROJECTIONS * len(ids):
                new = np.flatnonzero(~done)
            done[new] = True
            left -= len(new)
            near = np.concatenate([near, new])
            distance = np.concatenate([distance, np.sqrt(((vectors[new] - query) ** 2).sum(1))])
            best = np.lexsort((ids[near], distance))[:k]
            near, distance = near[best], distance[best]
            # A vector at distance d falls into a window of half-width d for two of three projections.
            if len(near) == k and distance[-1] <= width:
                break
            width *= 2 if len(near) < k else 1.4
        found += [(own, ids[i], d) for i, d in zip(near, distance, strict=True)]
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query row: ``query_id``, ``rank`` from 1, ``key`` and ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller key.  Every row but the query's own is a candidate; fewer than ``k``
    give fewer results.  Null or zero vectors, those with a null or non-finite
    component, and those not of the commonest length take no part.  A key that
    repeats is one row: that with the smallest vector.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).cast("long").alias("id"), _usable(F.col(vector)).alias("v"), is_query.alias("q"))
    usable = stored(usable.where("v is not null and id is not null").groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")))
    lengths = usable.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    schema = f"query_id long, `{key}` long, score double"
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    dims = lengths["dims"]
    usable = usable.where(F.size("v") == dims)

    # Every block of rows meets every block of queries, each pair in a task of bounded size.
    blocks = max(1, round(lengths["count"] / _block_rows(lengths["count"])))
    query_blocks = -(-max(1, usable.where("q").count()) // QUERIES_PER_BLOCK)
    block, query_block = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, query_blocks)]
    rows = usable.select(block.alias("block"), every[1].alias("queries"), "id", "v", F.lit(False).alias("q"))
    asked = usable.where("q").select(every[0].alias("block"), query_block.alias("queries"), "id", "v", "q")

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("q").to_numpy()
        ids, matrix = table.column("id").to_numpy(), _matrix(table.column("v"), dims)
        found = search_block(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k) if asks.any() and not asks.all() else []
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("query_id", key, "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    found = rows.unionByName(asked).groupBy("block", "queries").applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", key))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")

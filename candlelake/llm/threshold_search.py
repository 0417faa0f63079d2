"""Exact largest inner products by Fagin's threshold algorithm over sorted lists of each dimension."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

#: Vectors become whole numbers by this factor, rounded down.
SCALE = 256
#: Vectors that one task sorts and searches at a time, and queries that it answers from them.
SHARD_VECTORS, SHARD_QUERIES = 8192, 8192
#: Entries of each list read in the first round; every further round reads as many as all before it.
FIRST_DEPTH = 32


def top_products(vectors: np.ndarray, ids: np.ndarray, own: int, query: np.ndarray, k: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and inner products of the ``k`` best ``vectors``, ties to smaller ids, without the id ``own``.

    ``order`` has the row numbers sorted by each dimension. Lists are read from the end where the
    query's component makes products largest. Every row met is scored at once; no row still
    unmet can score more than the products at the places reached, so reading stops
    when the k-th best score lies above that bound.
    """
    used = np.flatnonzero(query)
    weights, falling = query[used], query[used] > 0
    unmet, best, scores = ids != own, np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    depth, rows = 0, len(vectors)
    while depth < rows:
        reach = min(max(FIRST_DEPTH, 2 * depth), rows) if len(used) else rows
        met = np.zeros(rows, bool)
        met[order[rows - reach : rows - depth, used[falling]]] = True
        met[order[depth:reach, used[~falling]]] = True
        new = np.flatnonzero(met & unmet if len(used) else unmet)
        unmet[new] = False
        best, scores = np.r_[best, new], np.r_[scores, vectors[new] @ query]
        kept = np.lexsort((ids[best], -scores))[:k]
        best, scores, depth = best[kept], scores[kept], reach
        last = order[np.where(falling, rows - depth, depth - 1), used]
        if len(best) == k and scores[-1] > weights @ vectors[last, used]:
            break
    return best, scores


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(members: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        if members.num_rows and queries.num_rows:
            vectors, asked = (t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (members, queries))
            if float(np.abs(vectors).max()) * float(np.abs(asked).max()) * vectors.shape[1] < 2**53:
                vectors, asked = vectors.astype(float), asked.astype(float)  # exact, and faster
            ids, order = members["id"].to_numpy(), np.argsort(vectors, axis=0, kind="stable")
            for own, query in zip(queries["id"].to_numpy(), asked, strict=True):
                best, scores = top_products(vectors, ids, own, query, k, order)
                for column, found in zip(columns, (np.full(len(best), own), ids[best], scores.astype(np.int64)), strict=True):
                    column.append(found)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

    return search


def _whole(rows: DataFrame) -> DataFrame:
    """``id``, ``size`` and whole-number ``vector`` of usable rows, one for each id.

    Components are bounded so that every inner product fits 64 bits.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * SCALE)
    bound = F.sqrt(F.lit(2.0**62) / F.size("embedding"))
    sound = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < bound))
    usable = rows.filter("vec_id is not null and size(embedding) > 0").filter(sound)
    vector = F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector")
    return usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(vector).withColumn("size", F.size("vector"))


def _parts(rows: DataFrame, size: int) -> int:
    return max(1, -(-rows.count() // size))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product, itself excepted, after rounding to whole numbers.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as ``floor(256 * x)``. Vectors
    and queries are dealt by id into shards of bounded size, every shard of queries meets every
    shard of vectors in a task of its own, and the best of all shards are merged.

    NULL or empty vectors, and those with NULL or non-finite components or with components
    beyond about 2 ** 31 / 256, take no part. Only vectors of a query's own length are compared with it. Of rows that
    repeat an id the greatest vector counts; empty tables give an empty result; other columns are
    ignored. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.
    """
    base, asked = _whole(vectors), _whole(queries)
    shards, groups = _parts(base, SHARD_VECTORS), _parts(asked, SHARD_QUERIES)

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        return rows.select("*", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)).groupBy("size", "shard", "group")

    members, seekers = dealt(base, "shard", shards, "group", groups), dealt(asked, "group", groups, "shard", shards)
    found = members.cogroup(seekers).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products among all embeddings with those whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return largest_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))

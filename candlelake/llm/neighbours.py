"""Largest inner products by multiprobe p-stable hashing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

TABLES, HASHES = 4, 4
#: Width of a hash interval where projections have a standard deviation of 1.
WIDTH = 2.4
#: A query visits each table's buckets in order of estimated success until they hold this share of the different vectors.
VISITED = 0.32
#: Vectors of a bucket compared in one task; larger buckets are dealt to several.
BLOCK = 8192
#: Products computed in another order differ by less than this share of the lengths' product.
ROUNDING = 1e-12


def projections(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Hash coordinates (rows x tables x hashes), in units of the interval width.

    Vectors get one more component that brings them all to the length of the longest
    one, and queries get a zero there: their nearest neighbours then are the vectors of
    largest inner product. Components of the projections are Gaussian, so 2-stable.
    """
    draw = np.random.default_rng(11)
    directions = draw.standard_normal((vectors.shape[1] + 1, TABLES * HASHES))
    shifts = draw.uniform(0, WIDTH, TABLES * HASHES)
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / (norms[:, None] if query else longest)
    last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    return ((np.c_[unit, last] @ directions + shifts) / WIDTH).reshape(-1, TABLES, HASHES)


def bucket_ids(cells: np.ndarray) -> np.ndarray:
    """One number for the table and the hash cells of each bucket (rows x tables x hashes)."""
    return ((cells.astype(np.int64) + 128) << 8 * np.arange(HASHES)).sum(axis=-1) | np.arange(TABLES) << 8 * HASHES


def probes(places: np.ndarray, buckets: np.ndarray, kinds: np.ndarray, usable: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each table, (query row, bucket index) pairs to visit.

    A bucket's chance to hold near vectors falls with the squared distance from the query
    to its cell, which orders the perturbed buckets. They are visited until they hold both
    the share ``VISITED`` of the different vectors, of which each bucket has ``kinds``,
    and ``least`` candidates, of which it has ``usable``.
    """
    for table in range(TABLES):
        own = np.flatnonzero(buckets >> 8 * HASHES == table)
        cells = (buckets[own, None] >> 8 * np.arange(HASHES) & 255) - 128
        at = places[:, table, None, :]
        order = np.argsort((np.maximum(0, np.maximum(cells - at, at - cells - 1)) ** 2).sum(axis=2), axis=1, kind="stable")
        seen, candidates = (np.cumsum(n[own][order], axis=1) - n[own][order] for n in (kinds, usable))
        row, rank = np.nonzero((seen < VISITED * kinds[own].sum()) | (candidates < least))
        yield row, own[order[row, rank]]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _best(k: int):
    """Exact inner products within one block: each query's ``k`` best vectors, ties to smaller ids."""

    def search(block: pa.Table) -> pa.Table:
        ids, asks, vectors = block["id"].to_numpy(), block["query"].to_numpy(zero_copy_only=False).astype(bool), _matrix(block["vector"])
        queries, members = np.flatnonzero(asks), np.flatnonzero(~asks)
        members = members[np.unique(ids[members], return_index=True)[1]]
        found: list[tuple] = []
        if len(queries) and len(members):
            # Copies of one vector share a score; only their k + 1 smallest ids can be among the k best others.
            _, first, same = np.unique(vectors[members], axis=0, return_index=True, return_inverse=True)
            kind = np.argsort(same.ravel(), kind="stable")
            copy = np.arange(len(kind)) - np.searchsorted(same.ravel()[kind], same.ravel()[kind])
            members, group = members[kind[copy <= k]], same.ravel()[kind[copy <= k]]
            longest = np.linalg.norm(vectors[members], axis=1).max()
            for i in range(0, len(queries), 512):
                part = queries[i : i + 512]
                scores = (vectors[part] @ vectors[members[np.searchsorted(group, np.arange(len(first)))]].T)[:, group]
                scores[ids[part][:, None] == ids[members][None, :]] = -np.inf
                # All that may tie with the k-th best go on, so that ids decide between equal exact products.
                last = np.partition(scores, -k, axis=1)[:, -k] if len(members) > k else np.full(len(part), -np.inf)
                last -= ROUNDING * np.linalg.norm(vectors[part], axis=1) * longest
                for q, row, least in zip(part, scores, last, strict=True):
                    near = members[(row >= least) & (row > -np.inf)]
                    exact = (vectors[near] * vectors[q]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    found.append((np.full(len(best), ids[q]), ids[near[best]], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` vectors of largest inner product found, itself excepted.

    Both tables have ``vec_id`` and ``embedding``, of one length throughout; a query is
    known by its id among the vectors. Rows with NULL ids, NULL or zero vectors, or NULL
    or non-finite components take no part. Vectors in the visited buckets are compared
    exactly, block by block, and the tables' finds merged. Copies of a vector do not use up
    the visited share, and a query gets fewer than ``k`` only where there are no more. The
    number of buckets is bounded by the hash intervals that a unit vector can reach.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product in double precision, ties to the smaller id. Repeated rows count once.
    """
    base, asked = _usable(vectors), _usable(queries)
    longest = base.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 1.0

    def member_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = bucket_ids(np.floor(projections(_matrix(batch.column(1)), longest, False)))
                rows = pa.array(np.repeat(np.arange(len(buckets)), TABLES))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(buckets.ravel())], ["id", "vector", "bucket"])

    members = base.mapInArrow(member_buckets, "id long, vector array<double>, bucket long")
    copies = members.groupBy("bucket", F.xxhash64("vector").alias("kind")).agg(F.count("*").alias("rows"), F.count_distinct("id").alias("ids"))
    counts = copies.groupBy("bucket").agg(F.sum("rows").alias("rows"), F.count("*").alias("kinds"), F.sum("ids").alias("ids")).orderBy("bucket").toPandas()
    buckets, sizes, kinds, usable = (counts[c].to_numpy(np.int64) for c in ("bucket", "rows", "kinds", "ids"))
    blocks = -(-sizes // BLOCK)

    def query_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                for row, bucket in probes(projections(_matrix(part.column(1)), longest, True), buckets, kinds, usable, k + 1):
                    times = blocks[bucket]
                    block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    row, bucket = np.repeat(row, times), np.repeat(bucket, times)
                    taken = pa.array(row)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(taken), part.column(1).take(taken), pa.array(buckets[bucket]), pa.array(block)], ["id", "vector", "bucket", "block"])

    widths = vectors.sparkSession.createDataFrame([(int(b), int(n)) for b, n in zip(buckets, blocks, strict=True)], "bucket long, blocks long")
    dealt = members.join(F.broadcast(widths), "bucket").select("id", "vector", "bucket", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.lit(False).alias("query"))
    asking = asked.mapInArrow(query_buckets, "id long, vector array<double>, bucket long, block long").withColumn("query", F.lit(True))
    found = dealt.unionByName(asking).groupBy("bucket", "block").applyInArrow(_best(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector has finite components, not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).filter(finite & F.exists(vector, lambda x: x != 0))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours among all embeddings of those whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))

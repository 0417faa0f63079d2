"""Mixing of overlapping sources to target sizes, by min-cost flow over membership patterns."""

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table
from candlelake.session import checkpoint_root

SPACES = r"[\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating, and the mixture's size relative to the corpus.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: Documents in each slice of a pattern's random order; the last slice is filled one by one.
SLICE_DOCS = 1000


def targets(sizes: dict, weights: dict, total: float, most: float = MOST_COPIES) -> dict:
    """Share of ``total`` for each source by weight, none above ``most`` times its size; the excess goes to the others."""
    found, left = {}, dict(weights)
    while left:
        unit = (total - sum(found.values())) / sum(left.values())
        full = [s for s, w in left.items() if w * unit > most * sizes[s]]
        if not full:
            return found | {s: w * unit for s, w in left.items()}
        for s in full:
            found[s] = float(most * sizes[s])
            del left[s]
    return found


def route(patterns: dict[tuple, int], quotas: dict, copies: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take from each membership pattern so that the sources get their quotas.

    A min-cost flow from patterns to the sources they belong to. Each pass over a
    pattern's words costs more than the one before, so no words repeat while fresh ones
    could serve. Passes are opened one after another, cheapest first; paths of least
    length then shift earlier assignments where that lets more quota be met.
    """
    need = {s: int(q) for s, q in quotas.items()}
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in patterns}
    members: dict = {s: [] for s in need}
    for pattern in patterns:
        for source in pattern:
            members[source].append(pattern)
    for _ in range(copies):
        for pattern, size in patterns.items():
            spare = size
            while spare > 0 and (path := _path(pattern, need, flow, members)):
                moved = min([spare, need[path[-1][1]], *(flow[p][s] for p, s in _released(path))])
                for p, s in _released(path):
                    flow[p][s] -= moved
                for p, s in path:
                    flow[p][s] += moved
                need[path[-1][1]] -= moved
                spare -= moved
    return {p: sum(f.values()) for p, f in flow.items()}


def _released(path: list[tuple]) -> list[tuple]:
    """Assignments that a path takes back: each later pattern gives up the source before it."""
    return [(path[i + 1][0], path[i][1]) for i in range(len(path) - 1)]


def _path(pattern: tuple, need: dict, flow: dict, members: dict) -> list[tuple] | None:
    """Shortest chain of (pattern, source) that ends at a source still in need."""
    queue, seen = deque([(pattern, [])]), set()
    while queue:
        at, path = queue.popleft()
        for s in at:
            if s in seen:
                continue
            seen.add(s)
            if need[s] > 0:
                return [*path, (at, s)]
            queue.extend((p, [*path, (at, s)]) for p in members[s] if p != at and flow[p][s] > 0)
    return None


def _fill(docs: pd.DataFrame) -> pd.DataFrame:
    """Take documents of one slice in order while they fit into what is left, then one more if that is nearer."""
    docs = docs.sort_values(["order", "size", "doc_id"])
    left, extra = int(docs["left"].iloc[0]), []
    for size in docs["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    docs["extra"] = extra
    more = docs[(docs["extra"] == 0) & (docs["size"] < 2 * left)]
    if len(more):
        docs.loc[(more["size"] - left).abs().idxmin(), "extra"] = 1
    return docs[["doc_id", "member", "size", "copies", "extra"]]


def mix(docs: DataFrame, quotas: dict, seed: int = 0, copies: int = MOST_COPIES) -> DataFrame:
    """How often the mixture takes each document.

    ``docs`` has ``doc_id``, ``size`` and ``member``, the sorted array of the sources
    that a document belongs to; ``quotas`` maps sources to words. One row per membership
    pattern reaches the driver, never documents. A pattern that is to give r times its
    words gives floor(r) copies of every document and the rest from a seeded random
    order, cut into slices of about ``SLICE_DOCS`` documents: whole slices by a running
    sum, the last one document by document.

    Returns ``doc_id``, ``member``, ``size`` and ``taken`` (copies). Repeated rows are
    documents of their own; documents without words are taken like others where their
    slice is taken; an empty table gives an empty result.
    """
    sums = {tuple(r.member): (r.size_, r.n) for r in docs.groupBy("member").agg(F.sum("size").alias("size_"), F.count("*").alias("n")).toLocalIterator()}
    taken = route({p: size for p, (size, _) in sums.items()}, quotas, copies)
    plan = [(list(p), taken[p] // size if size else 0, taken[p] % size if size else 0, max(1, n // SLICE_DOCS)) for p, (size, n) in sums.items()]
    kind = docs.schema["member"].dataType.simpleString()
    plans = docs.sparkSession.createDataFrame(plan, f"member {kind}, copies long, rest long, slices long")
    order = F.xxhash64("doc_id", F.lit(seed))
    rows = docs.select("doc_id", "member", "size", order.alias("order")).join(plans, "member").withColumn("slice", F.pmod("order", "slices"))
    before = Window.partitionBy("member").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("member", "slice").agg(F.sum("size").alias("all"), F.first("rest").alias("rest"))
    slices = slices.select("member", "slice", "all", (F.col("rest") - F.coalesce(F.sum("all").over(before), F.lit(0))).alias("left"))
    placed = rows.join(slices, ["member", "slice"])
    whole = placed.filter("left <= 0 or left >= all").select("doc_id", "member", "size", (F.col("copies") + (F.col("left") > 0).cast("long")).alias("taken"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, member {kind}, size long, copies long, extra long"
    part = placed.filter("left > 0 and left < all").select("doc_id", "member", "size", "order", "copies", "left", "slice")
    part = part.groupBy("member", "slice").applyInPandas(_fill, schema)
    return whole.unionByName(part.select("doc_id", "member", "size", (F.col("copies") + F.col("extra")).alias("taken")))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``member`` (its one source) and ``size`` in white-space separated words, 0 for a NULL text."""
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), SPACES), lambda w: w != "")).cast("long")
    return docs.select("doc_id", F.array("source").alias("member"), words.alias("size"))


def source_targets(docs: DataFrame) -> tuple[dict, dict]:
    """Size and target of each source of sized documents: ``WEIGHTS`` by code point, a NULL source last."""
    sizes = dict(docs.groupBy(F.col("member")[0]).agg(F.sum("size")).toLocalIterator())
    ranked = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ranked)}
    return sizes, targets(sizes, weights, SHARE * sum(sizes.values()))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mixture of one and a half times the corpus takes from each document."""
    checkpoint_root(spark)
    docs = sized(read_table(spark, tables_dir, "documents")).checkpoint()
    sizes, quotas = source_targets(docs)
    known = spark.createDataFrame([([s], n, quotas[s]) for s, n in sizes.items()], "member array<string>, source_size long, target double")
    mixture = mix(docs, quotas).join(known, "member")
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("taken") * F.col("size")).alias("taken"))

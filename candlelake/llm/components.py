"""Connected components of a link table, found by repeated distributed star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type. Returns ``node`` and
    ``component`` for every node that has a link to another one. Large-star steps
    hang each node's larger neighbours on its smallest neighbour, small-star steps
    hang the smaller ones there; they alternate until nothing moves, which takes a
    number of rounds logarithmic in the longest chain. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns
    edges = _directed(links.select(F.col(first).alias("a"), F.col(second).alias("b"))).checkpoint()
    state = _state(edges)
    while state["n"]:
        edges = _directed(_small_star(_large_star(edges))).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _directed(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))


def _state(edges: DataFrame) -> dict:
    return edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")).first().asDict()

"""The tree of shared conversation beginnings, from ternary search trees over ranges of conversations."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.session import checkpoint_root

#: Turns of different conversations that one task builds a tree of.
SHARD_TURNS = 250_000
#: Ids of equal conversations are joined in parts that agree but for so many last bits.
PART_BITS = 16
#: Bytes that stand for one turn in a path.
TURN_BYTES = 16
NO_ENDS = hashlib.sha256().hexdigest()
FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def median_order(count: int) -> Iterator[int]:
    """The numbers below ``count``: the middle one first, then the middle ones of both halves, and so on."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class TernaryTree:
    """A ternary search tree of sequences of turn ids, with one node for every different prefix.

    Of a node's three links the outer ones lead to smaller and larger turns in its own
    place, the middle one to the turns that follow it. Node 0 is the root. ``parents`` holds the
    node of the prefix one turn shorter, ``depths`` the length of the prefix, and ``sources``
    the first sequence that had it.
    """

    def __init__(self) -> None:
        self.turns, self.links, self.parents, self.depths, self.sources = [-1], [0, 0, 0], [0], [0], [-1]

    def insert(self, sequence: list[int], source: int) -> list[int]:
        """Add the sequence; returns the nodes of its prefixes."""
        turns, links, above, path = self.turns, self.links, 0, []
        for turn in sequence:
            link = 3 * above + 1
            while (node := links[link]) and turns[node] != turn:
                link = 3 * node + 2 * (turn > turns[node])
            if not node:
                node = links[link] = len(turns)
                turns.append(turn)
                links += (0, 0, 0)
                self.parents.append(above)
                self.depths.append(len(path) + 1)
                self.sources.append(source)
            path.append(node)
            above = node
        return path


def shard_nodes(shard: pa.Table) -> pa.Table:
    """All nodes below the root for one range of the sorted sequences.

    Only prefixes of the first and the last sequence can occur in other ranges too. These
    are open: ``node`` identifies them, and their figures leave out what other open nodes add.
    """
    order = sorted(range(shard.num_rows), key=shard["path"].to_pylist().__getitem__)
    paths, members, lowest, sizes, ends = (shard[c].take(pa.array(order, pa.int64())).to_pylist() for c in ("path", "n", "conv_id", "sizes", "ends_sha256"))
    sequences = [[path[i : i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)] for path in paths]
    code = {turn: i for i, turn in enumerate(sorted({turn for sequence in sequences for turn in sequence}))}

    tree, keys = TernaryTree(), {}
    n_convs, first, last = [0], [0], [NO_ENDS]
    for i in median_order(len(paths)):
        path = tree.insert([code[turn] for turn in sequences[i]], i)
        fresh = len(tree.turns) - len(first)
        n_convs += [0] * fresh
        first += [lowest[i]] * fresh
        last += [NO_ENDS] * fresh
        for node in path:
            n_convs[node] += members[i]
            first[node] = min(first[node], lowest[i])
        last[path[-1]] = ends[i]
        if i in (0, len(paths) - 1):
            prefix = hashlib.md5(usedforsecurity=False)
            for node, turn in zip(path, sequences[i], strict=True):
                prefix.update(turn)
                keys[node] = prefix.digest()

    nodes = range(1, len(first))
    sizes = [0] + [sizes[tree.sources[i]][tree.depths[i] - 1] for i in nodes]
    n_children, n_leaves, saved = ([0] * len(first) for _ in range(3))
    # A node is younger than those above it, so from the youngest on each subtree is complete before its top.
    for node in reversed(nodes):
        if node not in keys:
            above = tree.parents[node]
            n_leaves[node] = n_leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * sizes[node]
            n_children[above] += 1
            n_leaves[above] += n_leaves[node]
            saved[above] += saved[node]
    above = tree.parents[1:]
    return pa.table({
        "node": pa.array(map(keys.get, nodes), pa.binary()), "above": pa.array(map(keys.get, above), pa.binary()),
        "top": pa.array([sequences[tree.sources[i]][0] if i in keys else None for i in nodes], pa.binary()), "size": pa.array(sizes[1:], pa.int64()),
        "conv_id": first[1:], "depth": pa.array(tree.depths[1:], pa.int64()), "parent_conv_id": [first[i] for i in above], "n_convs": n_convs[1:],
        "n_children": n_children[1:], "n_leaves": n_leaves[1:], "saved_tokens": saved[1:], "ends_sha256": last[1:],
    })


def merged_nodes(parts: pa.Table) -> pa.Table:
    """The open nodes below one first turn, each put together from all ranges, with complete figures."""
    nodes: dict[bytes, dict] = {}
    for part in parts.to_pylist():
        node = nodes.setdefault(part["node"], part)
        if node is not part:
            node["conv_id"] = min(node["conv_id"], part["conv_id"])
            node["ends_sha256"] = max(node["ends_sha256"], part["ends_sha256"], key=NO_ENDS.__ne__)
            for figure in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[figure] += part[figure]
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        above = nodes.get(node["above"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return pa.Table.from_pylist(list(nodes.values()), parts.schema)


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its parts, which follow each other in the order of their ids."""
    current, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current and current["path"] == row["path"]:
                digest.update(b",")
                current["n"] += row["n"]
            else:
                if current:
                    done.append(current | {"ends_sha256": digest.hexdigest()})
                current, digest = row, hashlib.sha256()
            digest.update(row.pop("ids").encode())
        yield from _rows(done)
    if current:
        yield from _rows([current | {"ends_sha256": digest.hexdigest()}])


def _rows(rows: list[dict]) -> list[pa.RecordBatch]:
    schema = pa.schema({"path": pa.binary(), "n": pa.int64(), "conv_id": pa.int64(), "sizes": pa.list_(pa.int32()), "ends_sha256": pa.string()})
    return [pa.RecordBatch.from_pylist([{c: row[c] for c in schema.names} for row in rows], schema)] if rows else []


def different_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every different sequence of turns once: its ``path`` (a digest for each turn), the number ``n``
    and smallest ``conv_id`` of its conversations, the ``sizes`` of its turns, and the SHA-256 of all its ids."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("size"))
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
    every = ids.join(told, "conv_id", "left").select(
        F.unhex(F.array_join(F.coalesce(F.col("turns.digest"), F.array()), "")).alias("path"), "conv_id",
        F.coalesce(F.col("turns.size"), F.array().cast("array<int>")).alias("sizes"), F.shiftright("conv_id", PART_BITS).alias("part"),
    )
    parts = every.groupBy("path", "part").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("sizes").alias("sizes"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    return parts.repartition("path").sortWithinPartitions("path", "part").mapInArrow(_joined_ends, "path binary, n long, conv_id long, sizes array<int>, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The tree of all beginnings that conversations share, a row for each different one.

    ``turns`` has ``conv_id``, ``turn`` (their order, NULL first), ``role`` and ``text``. ``conversations``
    may name more ``conv_id``, of conversations without turns. Equal sequences are put
    together first. Their sorted paths are dealt to tasks in ranges, each of which builds a tree of
    its own; the few nodes on the borders of ranges are then merged.

    Returns ``conv_id`` (the smallest member; members are the conversations that begin like this),
    ``depth`` in turns, ``parent_conv_id`` (NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` below or at the node, ``saved_tokens`` (characters that need not be
    read again if each beginning is read once, for the whole subtree), and ``ends_sha256`` of the
    comma-joined ids of the members that end here.

    A NULL role or text counts as empty. Repeated rows are turns of their own; turns of
    equal number follow each other in the order of a digest. Rows without a ``conv_id`` do not
    count, nor do other columns. Without conversations there are no nodes. The digests of
    one conversation's turns, about 50 bytes each, must fit in a task's memory.
    """
    checkpoint_root(turns.sparkSession)
    sequences = different_sequences(turns, turns if conversations is None else conversations).checkpoint()
    total = sequences.agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.size("sizes")).alias("turns"), F.max(F.when(F.expr("path = X''"), F.col("ends_sha256"))).alias("ends")).first()
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, -(-(total["turns"] or 0) // shard_turns))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = list(batches)
        if sum(batch.num_rows for batch in shard):
            yield from shard_nodes(pa.Table.from_batches(shard)).to_batches(max_chunksize=10_000)

    schema = f"node binary, above binary, top binary, size long, {FIGURES}"
    nodes = sequences.filter("path != X''").repartitionByRange(shards, "path").mapInArrow(build, schema).checkpoint()
    border = nodes.filter("node is not null").groupBy("top").applyInArrow(merged_nodes, schema)
    within = nodes.filter("node is null")
    parents = border.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    below = within.filter("above is not null").join(parents, "above").withColumn("parent_conv_id", F.col("parent")).select(nodes.columns)
    everything = within.filter("above is null").unionByName(below).unionByName(border)
    figures = everything.select("conv_id", "depth", F.when(F.col("depth") == 1, F.lit(total["conv_id"])).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"), *nodes.columns[7:])

    tops = everything.filter("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = tops.filter(F.lit(total["n_convs"] is not None)).select(
        F.lit(total["conv_id"]).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.lit(total["n_convs"]).cast("long").alias("n_convs"),
        "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.lit(total["ends"] or NO_ENDS).alias("ends_sha256"),
    )
    return root.unionByName(figures)

"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced blocks."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.components import connected_components
from candlelake.llm.text import read_table, word_blocks
from candlelake.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints compared with one another in one go; larger buckets are split into tiles of this size.
TILE = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased. A bit is 1 if it is set in more than half of the shingles'
    XXH64 values (seed 42). A text of fewer words is one shingle.
    """
    digest, ones, total, carried = xxhash.xxh64_intdigest, np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.lower()):
        words = carried + block
        carried = words[-(shingle_words - 1) :] if shingle_words > 1 else []
        if len(words) < shingle_words:
            continue
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts, stops, line = (ends - lengths).tolist(), ends[shingle_words - 1 :].tolist(), b" ".join(words)
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops, strict=False)], np.uint64)
        ones += _bit_counts(hashes)
        total += len(hashes)
    if not total and carried:
        return digest(b" ".join(carried), 42)
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the values have each of the 64 bits set."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(bits), 255):
        counts += np.add.reduce(bits[i : i + 255], axis=0, dtype=np.uint8)
    return counts


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every document's whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py() or b"", shingle_words) for x in batch.column(1)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_within(values: np.ndarray, cells: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs of one cell differ in at most ``max_bits`` bits, as a packed square bit matrix.

    Bit i of all values forms one plane of packed 64-bit words. Every value's planes are
    XORed with the others' and the differences added up in bitwise carry-save counters,
    64 distances to a word; a value leaves the comparison once all its distances exceed
    the radius.
    """
    n = len(values)
    words = -(-n // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    other = np.ones((n, words * 64), bool)
    other[:, :n] = cells[:, None] != cells[None, :]
    over = np.packbits(other, axis=1, bitorder="little").view("<u8")
    own = np.arange(n)
    over[own, own // 64] |= np.uint64(1) << (own % 64).astype(np.uint64)
    near, rows = np.zeros((n, words), np.uint64), own
    depth = max_bits.bit_length()
    # Counters start so that they overflow exactly when a distance passes the radius.
    start = (1 << depth) - 1 - max_bits
    counters = [np.full((n, words), ~np.uint64(0) if start >> j & 1 else np.uint64(0)) for j in range(depth)]
    for bit in range(64):
        carry = planes[bit][None, :] ^ (np.uint64(0) - (values[rows] >> np.uint64(bit) & np.uint64(1)))[:, None]
        for j in range(depth):
            carry, counters[j] = carry & counters[j], counters[j] ^ carry
        over |= carry
        if bit % 8 == 7:
            alive = (over != ~np.uint64(0)).any(axis=1)
            if not alive.all():
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
            if not len(rows):
                return near
    near[rows] = ~over
    return near


def stars(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (member, first member) that join up each connected group of a packed bit matrix."""
    linked = near.any(axis=1)
    seen = np.zeros(len(near), bool)
    for first in np.flatnonzero(linked).tolist():
        if seen[first]:
            continue
        seen[first], front = True, np.array([first])
        while len(front):
            reached = np.bitwise_or.reduce(near[front], axis=0)
            members = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(near)])
            front = members[~seen[members]]
            seen[front] = True
            yield from ((x, first) for x in front.tolist())


def _links_in_cells(max_bits: int, tile: int):
    """Compares sorted rows (cell, fingerprint), as many whole cells at a time as fit in a tile."""

    def compare(cells: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        found = list(stars(close_within(values.view(np.uint64), cells, max_bits)))
        a, b = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else ([], [])))
        return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            ends = np.append(np.flatnonzero(cells[1:] != cells[:-1]) + 1, 0)[:-1]  # the last cell may go on
            start = 0
            while start < (ends[-1] if len(ends) else 0):
                stop = ends[max(np.searchsorted(ends, start + tile // 2, "right") - 1, np.searchsorted(ends, start, "right"))]
                yield compare(cells[start:stop], values[start:stop])
                start = stop
            cells, values = cells[start:], values[start:]
        if len(cells):
            yield compare(cells, values)

    return run


def similar_fingerprints(values: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of one another.

    ``values`` has one column of distinct signed 64-bit fingerprints. The bits are cut
    into ``max_bits + 2`` blocks: two close fingerprints agree in two blocks at least,
    so each pair of blocks gives a bucket in which they meet. A bucket of more than
    ``tile`` fingerprints is dealt into tiles, and each pair of tiles is one cell of
    work, so a very large group of near copies spreads over many tasks. Each cell
    returns only links enough to join its connected groups.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [F.shiftrightunsigned("fp", a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = [F.xxhash64(F.lit(i), blocks[x], blocks[y]) for i, (x, y) in enumerate(combinations(range(len(blocks)), 2))]
    rows = values.toDF("fp").select("fp", F.explode(F.array(*keys)).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / tile)
    own = F.pmod(F.hash("fp"), tiles)
    cell = F.transform(F.sequence(F.lit(0).cast("long"), tiles - 1), lambda t: F.xxhash64("bucket", F.least(own, t), F.greatest(own, t)))
    dealt = rows.join(sizes, "bucket").select("fp", F.explode(cell).alias("cell"))
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "cell").sortWithinPartitions("cell").select("cell", "fp").mapInArrow(_links_in_cells(max_bits, tile), "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of near duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest document id that links of at most ``max_bits`` differing bits reach.
    NULL and empty texts have fingerprint zero and link like any other. Repeated rows
    are returned repeatedly, an empty table gives an empty result, and other columns
    are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(similar_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))

"""Packing of whole documents into fixed-length training sequences with a controlled mixture."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.text import read_table
from candlelake.llm.tokens import word_tokenizer
from candlelake.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_ID = 1
#: A source sends at most this many tokens of a document in one turn.
TURN_TOKENS = 256
#: Text bytes packed by one task at a time.
LANE_BYTES = 8_000_000
#: Longer texts are dealt to the lanes in parts of so many tokens, so that none of them fills a lane.
LONG_BYTES, PART_TOKENS = 32_768, 1024
PIECES = "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def serving_order(sources: np.ndarray, sizes: np.ndarray, quanta: np.ndarray, deficits: np.ndarray) -> np.ndarray:
    """Order in which deficit round-robin serves parts of documents queued by source.

    Each round adds ``quanta[s]`` tokens to the deficit counter of source s, which
    starts at ``deficits[s]``; a source sends parts while its counter is positive, and
    what it overdraws carries into later rounds. A part therefore leaves in the first
    round whose credit exceeds the tokens its queue sent before it.
    """
    queued = np.argsort(sources, kind="stable")
    ends = np.cumsum(sizes[queued])
    first = np.searchsorted(sources[queued], sources[queued])
    before = ends - sizes[queued] - (ends - sizes[queued])[first]
    rounds = np.floor((before - deficits[sources[queued]]) / quanta[sources[queued]])
    return queued[np.lexsort((np.arange(len(queued)), rounds))]


def sequence_cuts(total: int, sequence_tokens: int) -> np.ndarray:
    """Starts of the sequences that hold ``total`` tokens, and the total: full ones, then powers of two without padding."""
    full, rest = divmod(total, sequence_tokens)
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.cumsum([0] + [sequence_tokens] * full + tail)


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, lane_bytes: int = LANE_BYTES) -> DataFrame:
    """Pieces of sequences that hold every document once, each source in its share of every stretch.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Documents, and parts of long ones, are dealt
    by hash into lanes of about ``lane_bytes``, random samples of the corpus. A lane serves
    its sources by deficit round-robin with their shares of the lane as quanta, so that they
    run out together. It starts with what the lanes before it left each source short of
    its share of the corpus or ahead of it, found by a prefix scan over lane totals: sources
    left behind go first, by one turn at most, as a lane cannot make up for more without
    giving whole sequences to one source. The served tokens
    are cut every ``sequence_tokens``; the end of a lane is cut into powers of two, so
    nothing is padded.

    Returns a row per piece: ``ids`` holds its token ids as little-endian 32-bit
    numbers, ``start`` its place in the document, ``offset`` its place in the sequence.
    A NULL or empty text is its end id alone; NULL sources form one source; a repeated
    row is packed as often as it stands; an empty table gives no pieces. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "source", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    bytes_ = (F.octet_length("text") + 1).cast("long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column(2)[row].as_py()
                ids = word_tokenizer(tokenizer_path).encode(text) + end
                starts = range(0, len(ids), 4 * PART_TOKENS)
                alike = batch.select(["doc_id", "source"]).take(pa.array([row] * len(starts)))
                parts = [ids[i : i + 4 * PART_TOKENS] for i in starts]
                sizes = [(len(text) + 1) * len(part) // len(ids) for part in parts]
                columns = [pa.nulls(len(parts), pa.binary()), pa.array(parts, pa.binary()), pa.array([i // 4 for i in starts]), pa.array([len(ids) // 4] * len(parts)), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([*alike.columns, *columns], ["doc_id", "source", "text", "ids", "before", "doc_tokens", "size"])

    checkpoint_root(docs.sparkSession)
    long = texts.filter(bytes_ > LONG_BYTES).mapInArrow(cut, f"doc_id {kind}, source string, text binary, ids binary, before long, doc_tokens long, size long").checkpoint()
    none = F.lit(None)
    short = texts.filter(bytes_ <= LONG_BYTES).select("*", none.cast("binary").alias("ids"), F.lit(0).cast("long").alias("before"), none.cast("long").alias("doc_tokens"), bytes_.alias("size"))
    total = texts.agg(F.sum(bytes_)).first()[0] or 0
    lanes = max(1, -(-total // lane_bytes))
    rows = short.unionByName(long).withColumn("lane", F.pmod(F.xxhash64("doc_id", "before"), F.lit(lanes)))
    supply = rows.groupBy("lane", "source").agg(F.sum("size").alias("size"))
    shares = supply.groupBy(F.col("source").alias("name")).agg((F.sum("size") / F.lit(float(max(total, 1)))).alias("share"))
    so_far = Window.orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    every = supply.groupBy("lane").agg(F.sum("size").alias("all")).select("lane", F.coalesce(F.sum("all").over(so_far), F.lit(0)).alias("all"))
    own = F.coalesce(F.sum("size").over(so_far.partitionBy("source")), F.lit(0))
    carried = (
        supply.select("lane", "source", own.alias("sent"))
        .join(every, "lane")
        .join(shares, F.col("source").eqNullSafe(F.col("name")))
        .select("lane", "source", (F.col("share") * F.col("all") - F.col("sent")).alias("deficit"))
        .toDF("lane", "source", "deficit")
    )

    def fill(key: tuple, lane: pa.Table, state: pa.Table) -> pa.Table:
        words = word_tokenizer(tokenizer_path)
        names = {s: i for i, s in enumerate(state["source"].to_pylist())}
        deficit = state["deficit"].to_numpy()
        ids = [part.as_py() or words.encode(text.as_py()) + end for text, part in zip(lane["text"], lane["ids"], strict=True)]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        doc_tokens = pc.coalesce(lane["doc_tokens"], pa.array(sizes)).to_numpy()
        sources = np.array([names[s] for s in lane["source"].to_pylist()], np.int64)
        per_byte = sizes.sum() / max(1, lane["size"].to_numpy().sum())
        turns = -(-sizes // TURN_TOKENS)
        doc = np.repeat(np.arange(len(sizes)), turns)
        first = TURN_TOKENS * (np.arange(len(doc)) - np.repeat(np.cumsum(turns) - turns, turns))
        part = np.minimum(TURN_TOKENS, sizes[doc] - first)
        quanta = np.bincount(sources, sizes, len(names)) * TURN_TOKENS / sizes.sum()
        order = serving_order(sources[doc], part, quanta, np.clip(deficit * per_byte, -TURN_TOKENS, TURN_TOKENS))
        stops = np.cumsum(part[order])
        cuts = sequence_cuts(int(stops[-1]), sequence_tokens)
        edges = np.union1d(cuts, stops)
        begin, stop = edges[:-1], edges[1:]
        at = np.searchsorted(stops, begin, "right")
        row, sequence = doc[order[at]], np.searchsorted(cuts, begin, "right") - 1
        start = first[order[at]] + begin - (stops - part[order])[at]
        length = stop - begin
        pieces = [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table({
            "doc_id": lane["doc_id"].take(pa.array(row)), "start": start + lane["before"].to_numpy()[row], "length": length, "ids": pa.array(pieces, pa.binary()),
            "doc_tokens": doc_tokens[row], "sequence_id": (key[0].as_py() << 32) + sequence, "offset": begin - cuts[sequence],
        })

    return rows.groupBy("lane").cogroup(carried.groupBy("lane")).applyInArrow(fill, PIECES.format(id=kind))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences, a row per piece with the checksum of its ids.

    ``tokenizer_dir`` is the folder of public tokenizer files, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, tables_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

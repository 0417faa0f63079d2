"""Removal of passages that documents share, by content-defined chunks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.text import read_table

#: A chunk ends where the rolling hash is lowest among the places at most so many bytes away.
REACH = 24
#: Chunks without such a place, in text that repeats itself, end after so many bytes.
MAX_BYTES = 512
#: A cut waits for white space over at most this many bytes, as many scripts write none.
NEAR_BYTES = 48
#: Texts share a passage only where at least this many bytes in a row are the same in both.
MIN_SPAN = 112
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], np.uint32).astype(np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + gear[byte]`` (16 bits) after every byte, hence of the last 16 bytes.

    Doubling the window four times gives all values at once.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def lowest_places(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash is the lowest within ``REACH`` on both sides, the first of equal ones."""
    edge = np.full(REACH, np.iinfo(hashes.dtype).max, hashes.dtype)
    lowest = np.concatenate([edge, hashes, edge])
    width = 1
    while width < REACH:
        step = min(width, REACH - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return np.flatnonzero((hashes < lowest[: len(hashes)]) & (hashes <= lowest[REACH + 1 :][: len(hashes)]))


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the text's chunks: after the first white space from each place the hash picks.

    Where none follows within ``NEAR_BYTES``, the chunk ends with the picked character. Only
    the text around a place decides whether a chunk ends there, so copies of a passage are
    cut alike but for their first and last bytes. Chunks end at ``MAX_BYTES`` where nothing
    else ends them, at the start of a character.
    """
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return []
    spaces = np.append(np.flatnonzero((data == 32) | (data == 10)) + 1, len(data))
    picked = lowest_places(gear_hashes(data))
    after = spaces[np.searchsorted(spaces, picked, "right")]
    characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    following = characters[np.searchsorted(characters, picked, "right")]
    ends = np.unique(np.append(np.where(after - picked <= NEAR_BYTES, after, following), len(data)))
    before = np.append(0, ends[:-1])
    for i in np.flatnonzero(ends - before > MAX_BYTES)[::-1]:
        extra, last = [], int(before[i])
        while ends[i] - last > MAX_BYTES:
            last += MAX_BYTES
            while text[last] & 0xC0 == 0x80:
                last -= 1
            extra.append(last)
        ends = np.insert(ends, i, extra)
    return ends.tolist()


def windows(edges: np.ndarray, min_span: int = MIN_SPAN) -> np.ndarray:
    """Stretches (start, end) of adjoining chunks that just reach ``min_span`` bytes, from the edges of a text's chunks.

    From every edge there is the shortest such stretch onwards and the shortest one
    backwards, so together they cover any longer stretch up to both its ends.
    """
    stop = np.searchsorted(edges, edges + min_span)
    begin = np.searchsorted(edges, edges - min_span, "right") - 1
    onwards, backwards = stop < len(edges), begin >= 0
    pairs = np.r_[np.c_[edges[onwards], edges[stop[onwards]]], np.c_[edges[begin[backwards]], edges[backwards]]]
    return np.unique(pairs, axis=0)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_128_digest
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            part = batch.slice(row, 500)
            places, spans, digests = [], [np.zeros((0, 2), np.int64)], []
            for place, value in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                text = value.as_py()
                found = windows(np.array([0, *chunk_ends(text)]))
                digests += [digest(text[a:b]) for a, b in found.tolist()]
                places += [place] * len(found)
                spans.append(found)
            starts, ends = np.concatenate(spans).T
            words = np.frombuffer(b"".join(digests), np.int32).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[:, :2].copy().view(np.int64).ravel()), pa.array(words[:, 2]), pa.array(places, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["digest", "check", "place", "start", "end"],
            )


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The bytes that any of the spans covers, as disjoint spans in order."""
    runs: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if runs and a <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(b, runs[-1][1]))
        else:
            runs.append((a, b))
    return runs


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, shared, removed = [], [], []
        for value, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            whole, spans = value.as_py(), spans.as_py() or []
            gone = united([(x["start"], x["end"]) for x in spans if not x["first"]])
            kept, last = [], 0
            for a, b in gone:
                kept.append(whole[last:a])
                last = b
            text.append(whole if whole is None else b"".join([*kept, whole[last:]]).decode())
            shared.append(sum(b - a for a, b in united([(x["start"], x["end"]) for x in spans])))
            removed.append(sum(b - a for a, b in gone))
        rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name not in ("text", "spans")]
        names = [name for name in batch.schema.names if name not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(text, pa.string()), pa.array(shared, pa.int64()), pa.array(removed, pa.int64())], [*names, "text", "shared_bytes", "removed_bytes"])


def remove_shared_passages(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Documents without the passages that an earlier place of the corpus holds too.

    Texts are cut into chunks where a rolling hash of the content says so, so an
    insertion moves only the chunks around it. Stretches of adjoining chunks that reach
    ``MIN_SPAN`` bytes are compared as wholes by 96 bits of their digests, so phrases that stand in different other
    documents never add up to a passage. Of equal stretches the one whose document has
    the smallest hash stays, and the others go. What goes therefore always stands in a document of
    smaller hash, or earlier in the same one, so one copy of every byte is left.

    Returns ``doc_id``, the columns to ``keep``, ``text``, ``shared_bytes`` (in stretches that occur
    elsewhere, kept or not) and ``removed_bytes``. A NULL text stays NULL, rows that
    repeat in id and text count as one document and stay alike, an empty table gives an
    empty result, and other columns are ignored.
    """
    kept = ["doc_id", *keep]
    rows = docs.select(F.struct(*kept).alias("kept"), F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("place"))
    stretches = rows.filter("text is not null").select("place", "text").mapInArrow(_windows, "digest long, check int, place long, start int, end int")
    shared = stretches.groupBy("digest", "check").agg(F.count("*").alias("n"), F.min(F.struct("place", "start")).alias("stays")).filter("n > 1").select("digest", "check", "stays")
    first = (F.col("stays.place") == F.col("place")) & (F.col("stays.start") == F.col("start"))
    spans = stretches.join(shared, ["digest", "check"]).select("place", F.struct("start", "end", first.alias("first")).alias("span")).distinct()
    spans = spans.groupBy("place").agg(F.collect_list("span").alias("spans"))
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, text string, shared_bytes long, removed_bytes long"
    cut = rows.join(spans, "place", "left").select("kept", "text", "spans").mapInArrow(_cut, schema)
    return cut.select("kept.*", "text", "shared_bytes", "removed_bytes")


def documents_without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, their repeated passages cut down to one copy."""
    return remove_shared_passages(read_table(spark, tables_dir, "documents"))

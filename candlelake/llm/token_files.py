"""Document lengths in flat token files, found by scanning for end-of-document ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens searched in one go.
BLOCK_TOKENS = 1 << 20
#: Tokens of a file read by one task.
RANGE_TOKENS = 1 << 25


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the file's name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _readable(path: str, length: int) -> bool:
    """Whether parts of the file can be read without Spark."""
    try:
        system, name = _opened(path)
        return system.get_file_info(name).size == length
    except (OSError, ValueError):
        return False


def token_counts(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS, range_tokens: int = RANGE_TOKENS) -> DataFrame:
    """Every document in the token files of a folder.

    The files hold little-endian ids of ``id_bytes`` bytes each, documents one after
    another, each closed by ``end_id``, and no index. Files of any length are dealt to
    tasks in ranges of ``range_tokens`` and searched in blocks; a scan over the blocks'
    last separators stitches documents that cross blocks. Ranges are read through
    PyArrow's file systems (local or mounted, HDFS, S3, GCS); in a store that only Spark
    reaches, files are read whole, at most 2 GB each.

    Returns ``file``, ``document`` (from 0), ``start`` (its first token) and ``tokens``
    (without the separator). Tokens after the last separator are a document of their own;
    empty documents count, and an empty file has none.
    """

    def found(path: str, ids: np.ndarray, begin: int, total: int) -> pa.RecordBatch:
        ends = np.flatnonzero(ids == end_id) + begin
        if begin + len(ids) == total and ids[-1] != end_id:
            ends = np.append(ends, total)
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([begin]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = _opened(path)
                with system.open_input_file(name) as file:
                    stop = min(first + range_tokens, -(-length // id_bytes))
                    for begin in range(first, stop, block_tokens):
                        part = file.read_at(min(block_tokens, stop - begin) * id_bytes, begin * id_bytes)
                        yield found(path, np.frombuffer(part, f"<u{id_bytes}"), begin, length // id_bytes)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}")
                for begin in range(0, len(ids), block_tokens):
                    yield found(path.as_py(), ids[begin : begin + block_tokens], begin, len(ids))

    stored = spark.read.format("binaryFile").load(folder)
    files = stored.select("path", "length").filter("length > 0")
    some = files.first()
    schema = "file string, block long, ends array<long>"
    if some is None or _readable(*some):
        ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / id_bytes), F.lit(range_tokens))).alias("first"))
        size = files.agg(F.sum("length")).first()[0] or 0
        tasks = max(spark.sparkContext.defaultParallelism, -(-size // (range_tokens * id_bytes)))
        blocks = ranges.repartition(tasks).mapInArrow(scan_ranges, schema)
    else:
        blocks = stored.select("path", "content").mapInArrow(scan_files, schema)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.coalesce(F.max(F.get("ends", F.size("ends") - 1)).over(before), F.lit(-1))
    stitched = blocks.select("file", "ends", last.alias("last"), F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("first"))
    each = stitched.select("file", "first", F.concat(F.array("last"), "ends").alias("edges"), F.posexplode("ends").alias("i", "end"))
    start = F.get("edges", F.col("i")) + 1
    return each.select("file", (F.col("first") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("tokens"))

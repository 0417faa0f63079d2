"""Helpers shared by the text operators."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The white-space separated words of a text in lists of about ``size`` bytes,
    so that a text of any length is read whole in bounded memory."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            gap = SPACE.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end

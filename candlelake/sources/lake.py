"""Writers and readers of the lake's partitioned tables (landed JSONL and Parquet tables)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTITION_COLUMNS, RAW_JSONL_SCHEMA

# Row order inside one written partition file.
BRONZE_FILE_ORDER = ["kline_start_time_ms", "event_time_ms", "ingestion_time"]


def write_landed_lines(lines: DataFrame, root: str) -> None:
    """Append landed lines (``value`` plus symbol, date, hour) as JSONL text under partition folders.

    Every write adds new, uniquely named files and never changes an existing one;
    an empty input writes no data file.
    """
    lines.select("value", *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).text(root)


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSONL under ``root`` with partition values as text and the file name of each line."""
    df = spark.read.schema(RAW_JSONL_SCHEMA).text(root)
    return df.select("value", F.col("_metadata.file_name").alias("file_name"), *PARTITION_COLUMNS)


def clustered(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One task per (symbol, date, hour) with rows ordered inside it, so each partition is one file."""
    order = order or BRONZE_FILE_ORDER
    return df.repartition(*PARTITION_COLUMNS).sortWithinPartitions(*PARTITION_COLUMNS, *[F.asc_nulls_first(c) for c in order])


def balanced(df: DataFrame, partitions: list[str], order: list[str]) -> DataFrame:
    """Rows of a partition together, ordered inside each task; a large partition is shared by several tasks and files."""
    return df.hint("rebalance", *partitions).sortWithinPartitions(*partitions, *order)


def refuse_streamed(spark: SparkSession, root: str) -> None:
    """Raise if a streaming sink keeps its log in ``root``: readers trust that log, so files written beside it break the table."""
    log = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{root} is written by a stream; give batch loads a folder of their own")


def write_partitioned(df: DataFrame, root: str, mode: str = "dynamic", order: list[str] | None = None) -> None:
    """Write Parquet partitioned by symbol, date and hour, one file per partition.

    ``mode`` ``"dynamic"`` replaces only the partitions present in ``df``;
    ``"append"`` adds files; ``"overwrite"`` replaces the whole table. A folder that a
    streaming sink writes is refused.
    """
    refuse_streamed(df.sparkSession, root)
    writer = clustered(df, order).write.partitionBy(*PARTITION_COLUMNS)
    if mode == "dynamic":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)
    elif mode == "append":
        writer.mode("append").parquet(root)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(root)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """A bronze-shaped table with the fixed 26-column schema; partition values stay text."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(root).select(*BRONZE_COLUMNS)

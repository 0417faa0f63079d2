"""Silver and gold table maintenance: builds, upserts, incremental gold refresh and compaction.

Tables are folders of Parquet partitioned by symbol, date and hour (gold by
width, symbol and bucket date). Jobs that keep a lake of their own store both by day
instead (``SILVER_DAYS``, ``GOLD_DAYS``): one minute candles fill an hour's file with 60 rows at
most, so hourly folders cost far more than the rows in them. Rewrites use dynamic partition overwrite and touch only
partitions whose content changes; the merged rows are checkpointed to the shared
checkpoint folder first, so a rewrite never reads the files it replaces.
"""

import uuid
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.functions.timeutil import MS_PER_DAY, utc_date_of_ms
from candlelake.operators.gold import DEFAULT_WIDTHS, aggregate_bars, assign_buckets
from candlelake.operators.silver import closed_candles, key_present, silver_candles, upsert
from candlelake.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, GOLD_SCHEMA, PARTITION_COLUMNS
from candlelake.session import checkpointed
from candlelake.sources.lake import balanced, read_bronze, write_partitioned

GOLD_PARTITIONS = ["width", "symbol", "bucket_date"]
SILVER_DAYS = ["date"]
GOLD_DAYS = ["width", "bucket_date"]
GOLD_TABLE_SCHEMA = T.StructType(GOLD_SCHEMA.fields + [T.StructField("bucket_date", T.StringType())])


def replace_partitions(rows: DataFrame, root: str, partitions: list[str]) -> None:
    """Write bronze or silver rows in place of those partitions of the table that they belong to."""
    if partitions == PARTITION_COLUMNS:
        write_partitioned(rows, root, mode="dynamic")
    else:
        writer = balanced(rows, partitions, ["symbol", "kline_start_time_ms"]).write.partitionBy(*partitions)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(root)


def build_silver(bronze: DataFrame, silver_root: str, partitions: list[str] = PARTITION_COLUMNS) -> None:
    """Write silver (closed candles, one per key), by default partitioned by symbol, date and hour.

    Dynamic overwrite replaces exactly the partitions silver holds, so a rerun over
    the same bronze leaves the same table.
    """
    replace_partitions(silver_candles(bronze), silver_root, partitions)


def _dates(rows: DataFrame, column: str) -> list[str]:
    """Distinct dates of a batch: one per calendar day."""
    return [r[0] for r in rows.select(column).distinct().collect() if r[0] is not None]


def _on(column: str, dates: list[str]) -> Column:
    """Partitions of these dates, and that of rows stored without one; prunes partition folders."""
    return F.col(column).isin(dates) | F.col(column).isNull()


def _days_from(dates: list[str], days: int) -> list[str]:
    """The given dates and the ``days - 1`` after each of them."""
    return sorted({(date.fromisoformat(d) + timedelta(i)).isoformat() for d in dates for i in range(days)})


def _in_partitions(rows: DataFrame, wanted: DataFrame, partitions: list[str]) -> DataFrame:
    """The ``rows`` of partitions that hold a row of ``wanted``; NULL is a partition like any other."""
    touched = wanted.select(*partitions).distinct()
    return rows.join(touched, on=[rows[c].eqNullSafe(touched[c]) for c in partitions], how="left_semi")


def stored_beside(spark: SparkSession, silver_root: str, batch: DataFrame, partitions: list[str] = PARTITION_COLUMNS) -> DataFrame:
    """The stored silver rows in all partitions that ``batch`` has rows for."""
    return _in_partitions(read_bronze(spark, silver_root).where(_on("date", _dates(batch, "date"))), batch, partitions)


def rewrite_changed(merged: DataFrame, changed: DataFrame, silver_root: str, partitions: list[str] = PARTITION_COLUMNS) -> None:
    """Write those partitions of the ``merged`` silver rows that hold ``changed`` ones."""
    replace_partitions(_in_partitions(merged, changed, partitions).select(*BRONZE_COLUMNS), silver_root, partitions)


def upsert_silver(spark: SparkSession, silver_root: str, batch: DataFrame, partitions: list[str] = PARTITION_COLUMNS) -> DataFrame:
    """Merge a batch of bronze updates into the stored silver table; return the changed rows.

    Only partitions that hold batch candidates are read, and only partitions whose
    rows change are rewritten. A key changes exactly when a batch row wins it,
    because the stored row wins exact ties; repeating a batch changes nothing.
    """
    cand = key_present(closed_candles(batch)).select(*BRONZE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = checkpointed(upsert(stored_beside(spark, silver_root, cand, partitions), cand, keep_origin=True))
    finally:
        cand.unpersist()
    changed = merged.where(F.col("_existing") == 0).drop("_existing")
    rewrite_changed(merged, changed, silver_root, partitions)
    return changed


def _with_bucket_date(bars: DataFrame) -> DataFrame:
    return bars.withColumn("bucket_date", utc_date_of_ms(F.col("bucket_start_ms")))


def _write_gold_rows(rows: DataFrame, gold_root: str, mode: str, partitions: list[str]) -> None:
    writer = balanced(rows, partitions, ["symbol", "bucket_start_ms"]).write.partitionBy(*partitions)
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(gold_root)


def write_gold(bars: DataFrame, gold_root: str, mode: str = "dynamic", partitions: list[str] = GOLD_PARTITIONS) -> None:
    """Write the gold tables in one job: one table per width (``<root>/width=<w>``), by default each partitioned
    by symbol and bucket date."""
    _write_gold_rows(_with_bucket_date(bars), gold_root, "dynamic" if mode == "dynamic" else "static", partitions)


def read_gold(spark: SparkSession, gold_root: str, widths: dict[str, int] | None = None) -> DataFrame:
    """Gold bars of the given widths (default all) as one DataFrame with the gold columns."""
    bars = spark.read.schema(GOLD_TABLE_SCHEMA).parquet(gold_root)
    if widths:
        bars = bars.where(F.col("width").isin(*widths))
    return bars.select(*GOLD_COLUMNS)


def refresh_gold(spark: SparkSession, silver_root: str, gold_root: str, changed: DataFrame, widths: dict[str, int] | None = None, partitions: list[str] = GOLD_PARTITIONS) -> None:
    """Recompute the gold buckets holding changed silver candles, from all of their candles.

    Each changed candle maps to one bucket per width; those buckets are rebuilt
    from the stored silver table, and their gold partitions are rewritten with the
    other buckets carried over unchanged. All widths are refreshed in one pass.
    """
    widths = widths or DEFAULT_WIDTHS
    keys = ["symbol", "width", "bucket_start_ms"]
    buckets = assign_buckets(changed, widths).select(*keys).distinct()
    bucket_dates = _dates(_with_bucket_date(buckets), "bucket_date")
    days = _days_from(bucket_dates, -(-max(widths.values()) // MS_PER_DAY))
    silver = read_bronze(spark, silver_root).where(_on("date", days))
    members = assign_buckets(silver, widths).join(buckets, on=keys, how="left_semi")
    fresh = _with_bucket_date(aggregate_bars(members))
    stored = spark.read.schema(GOLD_TABLE_SCHEMA).parquet(gold_root).where(_on("bucket_date", bucket_dates))
    kept = _in_partitions(stored, _with_bucket_date(buckets), partitions).join(buckets, on=keys, how="left_anti")
    merged = checkpointed(kept.unionByName(fresh.select(*kept.columns)))
    _write_gold_rows(merged, gold_root, "dynamic", partitions)


def compact(spark: SparkSession, root: str) -> str:
    """Rewrite a bronze-shaped table as one ordered file per partition; return the new table's root.

    The compacted copy is written beside the old table and becomes visible only
    when readers switch to the returned root, so no reader sees a partition empty
    or doubled. Rows and values are unchanged; compacting again changes nothing.
    """
    target = f"{root.rstrip('/')}-compacted-{uuid.uuid4().hex}"
    write_partitioned(read_bronze(spark, root), target, mode="overwrite")
    return target



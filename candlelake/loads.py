"""Jobs that write tables, each a function of (spark, tables_dir) returning what it wrote.

Each run writes into a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns the written table read back with its fixed
schema, so the result reflects what a reader of the lake would see.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions.timeutil import MS_PER_HOUR, MS_PER_MINUTE
from candlelake.operators import context, gold, latency, market, quality, series, silver
from candlelake.operators.candles import VALUE_COLUMNS
from candlelake.operators.flatten import bronze_rows
from candlelake.operators.landing import flatten_landed, merged_replicas, reject_class
from candlelake.plans.audit import AUDIT_SCHEMA, audited_loads
from candlelake.plans.bronze_load import HourRange, landed_hour_bounds, landing_hours_predicate, load_range
from candlelake.plans.cycle import run_cycles
from candlelake.plans.maintenance import GOLD_DAYS, SILVER_DAYS, build_silver, compact, read_gold, refresh_gold, replace_partitions, upsert_silver, write_gold
from candlelake.plans.sql_access import register_functions, write_gaps
from candlelake.schemas import BRONZE_COLUMNS, PARTITION_COLUMNS
from candlelake.session import work_dir
from candlelake.sources.lake import read_bronze, read_landed_lines, write_landed_lines, write_partitioned
from candlelake.sources.tables import read_raw_lines, read_table


def raw_to_bronze_range(
    spark: SparkSession,
    tables_dir: str,
    rng: HourRange | None = None,
    lookahead_hours: int = 1,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Load the landed lines of an hour range into a fresh bronze table and read it back.

    The default range runs from the earliest landed hour to one hour after the latest.
    """
    raw = read_raw_lines(spark, tables_dir)
    rng = rng or landed_hour_bounds(read_table(spark, tables_dir, "raw_kline_lines"))
    root = work_dir(spark, "bronze")
    load_range(raw, f"{root}/bronze", rng, lookahead_hours, symbols, rejects_root=f"{root}/rejects")
    return read_bronze(spark, f"{root}/bronze")


def raw_hour_range_scan(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    rng: HourRange | None = None,
) -> DataFrame:
    """Landed lines of the given symbol folders whose landing hour lies in the range.

    Defaults: symbols ``ORBUSDK`` and ``UNKNOWN``; the three hours from the
    earliest landed hour. Selection is by partition values only, which prunes
    partition folders and row groups instead of reading every file.
    """
    symbols = symbols or ["ORBUSDK", "UNKNOWN"]
    raw = read_table(spark, tables_dir, "raw_kline_lines")
    if rng is None:
        first = landed_hour_bounds(raw).start_ms
        rng = HourRange(first, first + 3 * MS_PER_HOUR)
    return raw.where(F.col("symbol").isin(*symbols) & landing_hours_predicate(rng.start_ms, rng.end_ms)).select("value", "file_name", "symbol", "date", "hour")


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver from the bronze history and read it back."""
    root = work_dir(spark, "silver")
    build_silver(read_table(spark, tables_dir, "bronze_klines"), root)
    return read_bronze(spark, root)


def silver_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver, then the merge of supplied candles into it, tagged with origin; read the merge back."""
    root = work_dir(spark, "silver-backfill")
    build_silver(read_table(spark, tables_dir, "bronze_klines"), f"{root}/silver")
    stored = read_bronze(spark, f"{root}/silver")
    merged = silver.backfill(stored, read_table(spark, tables_dir, "supplied_klines"))
    write_partitioned(merged, f"{root}/merged", mode="dynamic")
    return spark.read.schema(merged.schema).parquet(f"{root}/merged").select(*BRONZE_COLUMNS, "origin")


def gold_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one gold table per width from silver of the bronze history; read all back."""
    root = work_dir(spark, "gold")
    write_gold(gold.rollup(silver.silver_candles(read_table(spark, tables_dir, "bronze_klines"), VALUE_COLUMNS)), root)
    return read_gold(spark, root)


def candle_quality_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split bronze into passing and quarantined tables; read the quarantine back."""
    root = work_dir(spark, "quality")
    passing, quarantined = quality.split_quality(read_table(spark, tables_dir, "bronze_klines"))
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    write_partitioned(passing, f"{root}/passing", mode="dynamic")
    return spark.read.schema(quarantined.schema).parquet(f"{root}/quarantine")


def raw_jsonl_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landed line as JSONL under its partition folders and read the root back."""
    root = work_dir(spark, "landing")
    write_landed_lines(read_table(spark, tables_dir, "raw_kline_lines"), root)
    return read_landed_lines(spark, root).select(*PARTITION_COLUMNS, "value")


def bronze_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze partitioned by symbol, date and hour and read it back with the fixed schema."""
    root = work_dir(spark, "bronze-roundtrip")
    write_partitioned(read_table(spark, tables_dir, "bronze_klines"), root, mode="overwrite")
    return read_bronze(spark, root)


def bronze_dynamic_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze, then the supplied candles in dynamic overwrite mode; read the table back."""
    root = work_dir(spark, "bronze-overwrite")
    write_partitioned(read_table(spark, tables_dir, "bronze_klines"), root, mode="overwrite")
    write_partitioned(read_table(spark, tables_dir, "supplied_klines"), root, mode="dynamic")
    return read_bronze(spark, root)


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a bronze table from two appends (several files per partition), compact it, read the result."""
    root = work_dir(spark, "bronze-small-files")
    bronze = read_table(spark, tables_dir, "bronze_klines")
    write_partitioned(bronze.where(F.col("is_closed")), root, mode="append")
    write_partitioned(bronze.where(~F.coalesce(F.col("is_closed"), F.lit(False))), root, mode="append")
    return read_bronze(spark, compact(spark, root))


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver of the bronze history, upsert the flattened landed lines into it, read it back."""
    root = work_dir(spark, "silver-upsert")
    build_silver(read_table(spark, tables_dir, "bronze_klines"), root, SILVER_DAYS)
    upsert_silver(spark, root, bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir))).select(*BRONZE_COLUMNS), SILVER_DAYS)
    return read_bronze(spark, root)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and gold from history, upsert the landed lines, refresh only the changed buckets."""
    root = work_dir(spark, "gold-refresh")
    build_silver(read_table(spark, tables_dir, "bronze_klines"), f"{root}/silver", SILVER_DAYS)
    write_gold(gold.rollup(read_bronze(spark, f"{root}/silver")), f"{root}/gold", partitions=GOLD_DAYS)
    changed = upsert_silver(spark, f"{root}/silver", bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir))).select(*BRONZE_COLUMNS), SILVER_DAYS)
    refresh_gold(spark, f"{root}/silver", f"{root}/gold", changed, partitions=GOLD_DAYS)
    return read_gold(spark, f"{root}/gold")


def landed_gold_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: landed lines to bronze, bronze to silver, silver to gold, each written in turn."""
    root = work_dir(spark, "landed-gold")
    rows = bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir))).select(*BRONZE_COLUMNS)
    replace_partitions(rows, f"{root}/bronze", SILVER_DAYS)
    build_silver(read_bronze(spark, f"{root}/bronze"), f"{root}/silver", SILVER_DAYS)
    write_gold(gold.rollup(read_bronze(spark, f"{root}/silver")), f"{root}/gold", partitions=GOLD_DAYS)
    return read_gold(spark, f"{root}/gold")


def previous_hour_load(spark: SparkSession, tables_dir: str, bronze_root: str, as_of: datetime, symbols: list[str] | None = None) -> DataFrame:
    """The scheduled hourly load: the whole UTC hour before ``as_of`` into ``bronze_root``."""
    rng = HourRange.previous_hour(as_of.astimezone(timezone.utc))
    load_range(read_raw_lines(spark, tables_dir), bronze_root, rng, 1, symbols)
    return read_bronze(spark, bronze_root).where(
        (F.col("kline_start_time_ms") >= rng.start_ms) & (F.col("kline_start_time_ms") < rng.end_ms)
    )


def replica_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write what several collectors landed as one bronze history holding each distinct update once; read it back.

    Lines that bronze cannot use go to a rejects table beside it.
    """
    root = work_dir(spark, "replica-merge")
    raw = read_raw_lines(spark, tables_dir)
    flatten_landed(raw, with_value=True).withColumn("reason", reject_class()).where("reason != 'accepted'").write.parquet(f"{root}/rejects")
    merged = merged_replicas(flatten_landed(raw))
    write_partitioned(merged, f"{root}/bronze", mode="overwrite")
    return spark.read.schema(merged.schema).parquet(f"{root}/bronze").select(*merged.columns)


def rolling_day_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour ticker per symbol and hour, from silver that holds the history and the landed lines."""
    return gold.trailing_day(silver_upsert(spark, tables_dir))


def hourly_return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of the hourly returns of every two symbols, from the refreshed gold table."""
    return gold.return_correlations(gold_refresh(spark, tables_dir).where("width = '1h'"))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly index of each quote currency, weighted by volume, from the refreshed gold table."""
    return market.market_index(gold_refresh(spark, tables_dir).where("width = '1h'"))


def range_forecast(spark: SparkSession, tables_dir: str, split_ms: int | None = None) -> DataFrame:
    """How far each symbol's price ranges in an hour, forecast for the latest third of the refreshed gold table."""
    return market.range_forecasts(gold_refresh(spark, tables_dir).where("width = '1h'"), split_ms)


def backfill_fetch_plan(spark: SparkSession, tables_dir: str, from_ms: int | None = None, to_ms: int | None = None, most: int = 1000) -> DataFrame:
    """Fetches for the candles that neither the upserted silver table nor the supplied candles hold.

    All symbols are wanted from the first to the last stored candle, unless ``from_ms`` and ``to_ms`` say otherwise.
    """
    stored = silver_upsert(spark, tables_dir)
    first, last = series.minute_starts(stored).agg(F.min("kline_start_time_ms"), F.max("kline_start_time_ms")).first()
    first, last = first if from_ms is None else from_ms, last if to_ms is None else to_ms
    supplied = silver.closed_candles(read_table(spark, tables_dir, "supplied_klines")).select(*BRONZE_COLUMNS)
    if first is None or last is None:
        first, last = 0, -MS_PER_MINUTE  # nothing is stored, so no range is wanted
    return series.missing_fetches(stored.unionByName(supplied), first, last, most)


def hourly_lake_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lake from empty tables, with a cycle for each hour in which lines landed; returns the cycles' records."""
    return run_cycles(read_raw_lines(spark, tables_dir), work_dir(spark, "lake-cycles"))


def candle_market_context(spark: SparkSession, tables_dir: str, market: str = "ORBUSDK") -> DataFrame:
    """Every one-minute candle with the close of ``market`` that was known when it began, and its age."""
    landed = bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir))).select(*BRONZE_COLUMNS)
    updates = read_table(spark, tables_dir, "bronze_klines").unionByName(landed)
    return context.market_context(silver_upsert(spark, tables_dir), updates, market)


def activity_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading activity by quote currency, symbol and day, with all subtotals, from the upserted silver table."""
    return context.activity(silver_upsert(spark, tables_dir))


def stored_latency_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store hourly summaries of the receive delay and answer longer ranges from them."""
    root = work_dir(spark, "latency-summaries")
    latency.hourly_summaries(bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir)))).write.partitionBy("date").parquet(root)
    return latency.summarised_delays(spark.read.schema(latency.SUMMARY_SCHEMA).parquet(root))


#: Everything the three table functions return, as one table.
LAKE_CONTENTS = """
    SELECT 'candle' AS kind, symbol, interval AS width, kline_start_time_ms AS start_ms, 1L AS candles, close_price AS close FROM candles(NULL, NULL, NULL)
    UNION ALL SELECT 'gap', symbol, interval, gap_start_ms, missing_candles, NULL FROM gaps(NULL, NULL, NULL)
    UNION ALL SELECT 'bar', symbol, width, bucket_start_ms, candle_count, close FROM bars(NULL, NULL, NULL)
"""


def sql_lake_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, its gaps and gold, make them callable from SQL, and select all of them in SQL text."""
    root = work_dir(spark, "sql-access")
    build_silver(read_table(spark, tables_dir, "bronze_klines"), f"{root}/silver")
    candles = read_bronze(spark, f"{root}/silver")
    write_gaps(candles, f"{root}/gaps")
    write_gold(gold.rollup(candles), f"{root}/gold")
    register_functions(spark, f"{root}/silver", f"{root}/gaps", f"{root}/gold")
    return spark.sql(LAKE_CONTENTS)


def bronze_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every job request as a load of its own and read back the records of how each ended."""
    root = work_dir(spark, "load-audit")
    audited_loads(read_table(spark, tables_dir, "run_requests"), read_raw_lines(spark, tables_dir), f"{root}/bronze", f"{root}/audit", f"{root}/hours")
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{root}/audit")


def trusted_gold_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold from history, landed lines and supplied candles that pass every quality rule.

    Writes the failing rows of all sources (``quarantine``), silver with the origin of each
    candle, and gold with the share of minutes present; reads gold back.
    """
    root = work_dir(spark, "trusted-gold")
    sources = {
        "bronze": read_table(spark, tables_dir, "bronze_klines"),
        "landed": bronze_rows(flatten_landed(read_raw_lines(spark, tables_dir))).select(*BRONZE_COLUMNS),
        "supplied": read_table(spark, tables_dir, "supplied_klines"),
    }
    good = {}
    for name, rows in sources.items():
        good[name], bad = quality.split_quality(rows)
        bad.write.parquet(f"{root}/quarantine/table={name}")
    candles = silver.backfill(silver.silver_candles(good["bronze"].unionByName(good["landed"])), good["supplied"])
    replace_partitions(candles, f"{root}/silver", SILVER_DAYS)
    stored = spark.read.schema(candles.schema).parquet(f"{root}/silver")
    minutes = F.count("*") * MS_PER_MINUTE / F.first("width_ms")
    bars = gold.aggregate_bars(gold.assign_buckets(stored), {"supplied_candles": F.count_if(F.col("origin") == "supplied"), "completeness": minutes})
    bars.write.partitionBy("width").parquet(f"{root}/gold")
    return spark.read.schema(bars.schema).parquet(f"{root}/gold").select(*bars.columns)

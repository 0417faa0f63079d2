"""Table functions that let users select candles, gaps and bars in plain SQL.

After ``register_functions`` a session answers, for example::

    SELECT * FROM candles('ORBUSDK', TIMESTAMP '2026-03-02 09:00:00Z', TIMESTAMP '2026-03-02 12:00:00Z')
    SELECT symbol, sum(missing_candles) FROM gaps(NULL, NULL, NULL) GROUP BY symbol

All three take a symbol, a start and an end instant (exclusive); NULL means no limit. Limits
are folded into partition filters, so a call reads only the folders it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.functions.timeutil import MS_PER_DAY, utc_date_of_ms
from candlelake.operators.series import candle_gaps
from candlelake.plans.maintenance import GOLD_TABLE_SCHEMA
from candlelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS

_TEXT, _LONG, _TIME = T.StringType(), T.LongType(), T.TimestampType()
GAP_SCHEMA = T.StructType([
    T.StructField(name, kind) for name, kind in {
        "symbol": _TEXT, "interval": _TEXT, "gap_start_ms": _LONG, "gap_end_ms": _LONG, "gap_start": _TIME, "gap_end": _TIME, "missing_candles": _LONG, "gap_date": _TEXT,
    }.items()
])


def write_gaps(silver: DataFrame, gaps_root: str) -> None:
    """Store the runs of missing candles by symbol and the UTC day they begin on, as their ends may lie far apart."""
    gaps = candle_gaps(silver).withColumn("gap_date", utc_date_of_ms(F.col("gap_start_ms")))
    gaps.repartition("symbol", "gap_date").write.mode("overwrite").partitionBy("symbol", "gap_date").parquet(gaps_root)


def _register(spark: SparkSession, name: str, root: str, schema: T.StructType, columns: list[str], start_ms: str, day: str) -> None:
    spark.read.schema(schema).parquet(root).createOrReplaceTempView(f"stored_{name}")
    returns = ", ".join(f"`{c}` {schema[c].dataType.simpleString()}" for c in columns)

    def utc_day(limit: str) -> str:
        return f"CAST(date_add(DATE '1970-01-01', CAST(floor(unix_millis({limit}) / {MS_PER_DAY}) AS INT)) AS STRING)"

    def micros(column: str) -> str:
        return f"{column} * 1000"

    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(of_symbol STRING, from_time TIMESTAMP, to_time TIMESTAMP) RETURNS TABLE ({returns})
        RETURN SELECT {", ".join(f"`{c}`" for c in columns)} FROM stored_{name}
        WHERE (of_symbol IS NULL OR symbol = of_symbol)
          AND (from_time IS NULL OR ({micros(start_ms)} >= unix_micros(from_time) AND {day} >= {utc_day("from_time")}))
          AND (to_time IS NULL OR ({micros(start_ms)} < unix_micros(to_time) AND {day} <= {utc_day("to_time")}))
    """)


def register_functions(spark: SparkSession, silver_root: str, gaps_root: str, gold_root: str) -> None:
    """Make ``candles``, ``gaps`` and ``bars`` callable from SQL text in this session, over the stored tables."""
    _register(spark, "candles", silver_root, BRONZE_SCHEMA, BRONZE_COLUMNS, "kline_start_time_ms", "date")
    _register(spark, "gaps", gaps_root, GAP_SCHEMA, GAP_SCHEMA.names[:-1], "gap_start_ms", "gap_date")
    _register(spark, "bars", gold_root, GOLD_TABLE_SCHEMA, GOLD_COLUMNS, "bucket_start_ms", "bucket_date")

"""Fixed schemas of the lake's tables.

Every reader passes one of these, so partition values such as ``"07"`` stay text
and no job pays for a schema-inference pass over the data.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
VOLUME = T.DecimalType(28, 8)
SUM_VOLUME = T.DecimalType(38, 8)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time_ms", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("kline_start_time_ms", T.LongType()),
        T.StructField("kline_start_time", T.TimestampType()),
        T.StructField("kline_close_time_ms", T.LongType()),
        T.StructField("kline_close_time", T.TimestampType()),
        T.StructField("interval", T.StringType()),
        T.StructField("open_price", PRICE),
        T.StructField("high_price", PRICE),
        T.StructField("low_price", PRICE),
        T.StructField("close_price", PRICE),
        T.StructField("base_volume", VOLUME),
        T.StructField("quote_volume", VOLUME),
        T.StructField("trade_count", T.LongType()),
        T.StructField("is_closed", T.BooleanType()),
        T.StructField("first_trade_id", T.LongType()),
        T.StructField("last_trade_id", T.LongType()),
        T.StructField("taker_buy_base_volume", VOLUME),
        T.StructField("taker_buy_quote_volume", VOLUME),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
PARTITION_COLUMNS = ["symbol", "date", "hour"]
CANDLE_KEY = ["symbol", "interval", "kline_start_time_ms"]

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)

# Landed JSONL read back from a partitioned landing root.
RAW_JSONL_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("recv_time", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)

RUN_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("start_hour", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("end_hour", T.StringType()),
    ]
)

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency_pair", T.StringType()),
        T.StructField("rate_date", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_kline_lines": RAW_LINES_SCHEMA,
    "bronze_klines": BRONZE_SCHEMA,
    "supplied_klines": BRONZE_SCHEMA,
    "feed_messages": FEED_SCHEMA,
    "run_requests": RUN_REQUESTS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("width", T.StringType()),
        T.StructField("bucket_start_ms", T.LongType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("base_volume", SUM_VOLUME),
        T.StructField("quote_volume", SUM_VOLUME),
        T.StructField("trade_count", T.LongType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("candle_count", T.LongType()),
    ]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

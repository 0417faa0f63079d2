"""Flatten landed envelopes into typed bronze rows.

Each line is parsed once; its class (``ok``, ``invalid_json``, ``no_payload``,
``no_kline``) is kept beside the 26 bronze columns so the same plan yields both
accepted rows and rejects.
"""

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from candlelake.functions import casts
from candlelake.functions.jsonparse import ENVELOPE_FIELDS, KLINE_FIELDS, PAYLOAD_FIELDS, WRITTEN_KLINE_FIELDS, json_object, read_lines, text_fields
from candlelake.functions.timeutil import (
    parse_iso_instant,
    utc_date_of_ms,
    utc_hour_of_ms,
    whole_second_timestamp,
)
from candlelake.schemas import BRONZE_COLUMNS

LINE_STATUS = "line_status"


def _typed_payload(pay: Column, kl: Column) -> dict:
    start = casts.to_long(kl["kline_start_time_ms"])
    close = casts.to_long(kl["kline_close_time_ms"])
    event = casts.to_long(pay["event_time_ms"])
    return {
        "event_type": pay["event_type"],
        "event_time_ms": event,
        "event_time": whole_second_timestamp(event),
        "kline_start_time_ms": start,
        "kline_start_time": whole_second_timestamp(start),
        "kline_close_time_ms": close,
        "kline_close_time": whole_second_timestamp(close),
        "interval": kl["interval"],
        "open_price": casts.to_price(kl["open_price"]),
        "high_price": casts.to_price(kl["high_price"]),
        "low_price": casts.to_price(kl["low_price"]),
        "close_price": casts.to_price(kl["close_price"]),
        "base_volume": casts.to_volume(kl["base_volume"]),
        "quote_volume": casts.to_volume(kl["quote_volume"]),
        "trade_count": casts.to_long(kl["trade_count"]),
        "is_closed": casts.to_boolean(kl["is_closed"]),
        "first_trade_id": casts.to_long(kl["first_trade_id"]),
        "last_trade_id": casts.to_long(kl["last_trade_id"]),
        "taker_buy_base_volume": casts.to_volume(kl["taker_buy_base_volume"]),
        "taker_buy_quote_volume": casts.to_volume(kl["taker_buy_quote_volume"]),
        "symbol": pay["symbol"],
    }


def parse_lines(df: DataFrame, value: str = "value", passthrough: dict | None = None) -> DataFrame:
    """Parse each line of ``df[value]`` into text structs: ``_env``, ``_pay``, ``_k`` and ``_ok``.

    ``passthrough`` maps output names to input columns carried alongside.
    """
    passthrough = passthrough or {}
    keep = [F.col(src).alias(dst) for dst, src in passthrough.items()]

    v, line, payload = F.col("_v"), F.col("_line"), F.col("_line.payload")
    envelope = F.when(line.isNotNull(), F.struct(*[line[name].alias(name) for _, name in ENVELOPE_FIELDS]))
    message = F.when(payload.isNotNull(), F.struct(*[payload[name].alias(name) for _, name in PAYLOAD_FIELDS]))
    return read_lines(df, value, *keep).select(
        *passthrough.keys(),
        parse_once(
            (line.isNotNull() | v.isNotNull()).alias("_ok"),
            F.coalesce(envelope, text_fields(v, "$", ENVELOPE_FIELDS)).alias("_env"),
            F.coalesce(message, text_fields(v, "$.payload", PAYLOAD_FIELDS)).alias("_pay"),
            F.coalesce(payload["k"], text_fields(v, "$.payload.k", WRITTEN_KLINE_FIELDS)).alias("_k"),
        ),
    )


def parse_once(*fields: Column) -> Column:
    """Emit the parsed fields through a one-row generator.

    Catalyst pushes a filter on a projected column below the projection by
    substituting its expression, which would re-run the JSON parse inside the
    filter (before any repartition) and again in the projection. Filters are not
    pushed through a generator's output, so the parse runs exactly once per line.
    """
    return F.inline(F.array(F.struct(*fields)))


def line_status(ok: Column, pay: Column, kl: Column) -> Column:
    return (
        F.when(~ok, F.lit("invalid_json"))
        .when(pay.isNull(), F.lit("no_payload"))
        .when(kl.isNull(), F.lit("no_kline"))
        .otherwise(F.lit("ok"))
    )


def flatten_lines(df: DataFrame, value: str = "value", passthrough: dict | None = None) -> DataFrame:
    """All lines with the 26 bronze columns, ``line_status`` and any passthrough columns.

    Lines that are not one JSON object keep NULL bronze columns and status
    ``invalid_json``; callers split accepted rows and rejects on the status.
    """
    passthrough = passthrough or {}
    parsed = parse_lines(df, value, passthrough)
    env, pay, kl = F.col("_env"), F.col("_pay"), F.col("_k")
    typed = _typed_payload(pay, kl)
    typed["ingestion_time"] = parse_iso_instant(env["ingestion_time"])
    typed["source_system"] = env["source_system"]
    typed["stream"] = env["stream"]
    start = F.col("kline_start_time_ms")
    stage = parsed.select(
        *passthrough.keys(),
        line_status(F.col("_ok"), pay, kl).alias(LINE_STATUS),
        *[typed[c].alias(c) for c in BRONZE_COLUMNS if c not in ("date", "hour")],
    )
    return stage.select(
        *[c for c in BRONZE_COLUMNS if c not in ("date", "hour")],
        utc_date_of_ms(start).alias("date"),
        utc_hour_of_ms(start).alias("hour"),
        LINE_STATUS,
        *passthrough.keys(),
    )


def bronze_rows(flat: DataFrame) -> DataFrame:
    """Flattened lines that parsed as JSON objects, with the 26 bronze columns (and passthrough)."""
    return flat.where(F.col(LINE_STATUS) != "invalid_json")


def feed_rows(df: DataFrame, source_system: str, passthrough: dict | None = None) -> DataFrame:
    """Flatten raw feed messages (no envelope) with the payload rules of the bronze flatten.

    ``ingestion_time`` is the receive time, ``stream`` is copied and ``source_system``
    is the given constant. Adds ``line_status`` as for landed lines.
    """
    passthrough = dict(passthrough or {})
    keep = [F.col(src).alias(dst) for dst, src in passthrough.items()]
    parsed = df.select(
        *keep,
        F.col("recv_time").alias("_recv"),
        F.col("stream").alias("_stream"),
        json_object("message").alias("_v"),
    ).select(
        *passthrough.keys(),
        "_recv",
        "_stream",
        parse_once(
            F.col("_v").isNotNull().alias("_ok"),
            text_fields(F.col("_v"), "$", PAYLOAD_FIELDS).alias("_pay"),
            text_fields(F.col("_v"), "$.k", KLINE_FIELDS).alias("_k"),
        ),
    )
    pay, kl = F.col("_pay"), F.col("_k")
    typed = _typed_payload(pay, kl)
    typed["ingestion_time"] = F.col("_recv")
    typed["source_system"] = F.lit(source_system)
    typed["stream"] = F.col("_stream")
    stage = parsed.select(
        *passthrough.keys(),
        line_status(F.col("_ok"), pay, kl).alias(LINE_STATUS),
        *[typed[c].alias(c) for c in BRONZE_COLUMNS if c not in ("date", "hour")],
    )
    start = F.col("kline_start_time_ms")
    return stage.select(
        *[c for c in BRONZE_COLUMNS if c not in ("date", "hour")],
        utc_date_of_ms(start).alias("date"),
        utc_hour_of_ms(start).alias("hour"),
        LINE_STATUS,
        *passthrough.keys(),
    )

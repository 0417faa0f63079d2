"""Reports over landed raw lines: validity, envelope fields, casts, audits and lateness.

Every report reads the landed-lines table once and parses each line once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.functions import casts
from candlelake.functions.jsonparse import KLINE_FIELDS, PAYLOAD_FIELDS, has_object, json_object, read_lines, string_field, written_fields
from candlelake.functions.timeutil import (
    MS_PER_HOUR,
    epoch_ms,
    floor_to,
    iso_utc_micros,
    parse_iso_instant,
    partition_hour_ms,
    utc_date_of_ms,
    utc_hour_of_ms,
)
from candlelake.operators.flatten import LINE_STATUS, flatten_lines, parse_once
from candlelake.schemas import BRONZE_COLUMNS
from candlelake.session import checkpointed

RAW_PASSTHROUGH = {"file_name": "file_name", "landing_symbol": "symbol", "landing_date": "date", "landing_hour": "hour"}


def flatten_landed(raw: DataFrame, with_value: bool = False) -> DataFrame:
    """Flatten landed lines, keeping their file and landing partition (``landing_*``)."""
    keep = dict(RAW_PASSTHROUGH)
    if with_value:
        keep["value"] = "value"
    return flatten_lines(raw, "value", keep)


def json_validity(raw: DataFrame) -> DataFrame:
    """Each landed line with its class: ok, invalid_json, no_payload or no_kline."""
    flat = flatten_lines(raw, "value", {"file_name": "file_name", "raw_value": "value"})
    return flat.select("file_name", F.col("raw_value").alias("value"), F.col(LINE_STATUS).alias("status"))


def envelope_fields(raw: DataFrame) -> DataFrame:
    """Partition values, file and the envelope's top-level string fields of each landed line."""
    parsed = raw.select("symbol", "date", "hour", "file_name", json_object("value").alias("_v"))
    v = F.col("_v")
    return parsed.select(
        "symbol", "date", "hour", "file_name",
        string_field(v, "$.ingestion_time").alias("ingestion_time_text"),
        string_field(v, "$.source_system").alias("source_system"),
        string_field(v, "$.stream").alias("stream"),
        has_object(v, "$.payload").alias("has_payload"),
    )


def _members(rows: DataFrame) -> DataFrame:
    """The members of each row's JSON object ``value``, with their JSON Pointer, value and type."""
    named = rows.select("seen", "path", F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("name", "value"))
    escaped = F.replace(F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
    kind = F.lower(F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0))
    known = F.when(kind.isin("string", "boolean", "object", "array"), kind).when(F.coalesce(kind, F.lit("void")) == "void", "null").otherwise("number")
    return named.select("seen", F.concat("path", F.lit("/"), escaped).alias("path"), "value", known.alias("type"))


def payload_fields(raw: DataFrame) -> DataFrame:
    """Every field of the landed payloads by JSON Pointer and type: lines that carry it, when it was seen, and whether bronze reads it.

    Lines as the venue sends them are grouped by the fields they carry. In all others, nested
    objects are entered level by level until none is left; arrays are values.
    """
    lines = read_lines(raw, "value").select(parse_once(F.col("_line").alias("line"), F.col("_v").alias("v")))
    span = [F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")]
    carried = [F.when(F.col(f"line.{column}").isNotNull(), F.struct(F.lit(path).alias("path"), F.lit(kind).alias("type"))) for path, kind, column in written_fields()]
    alike = lines.where("line is not null").select(F.array_compact(F.array(*carried)).alias("carried"), parse_iso_instant("line.ingestion_time").alias("seen"))
    alike = alike.groupBy("carried").agg(F.count("*").alias("rows"), *span).select(F.inline("carried"), "rows", "first_seen", "last_seen")

    seen = parse_iso_instant(F.try_variant_get("v", "$.ingestion_time", "string"))
    others = lines.where(has_object(F.col("v"), "$.payload")).select(seen.alias("seen"), F.lit("").alias("path"), F.try_variant_get("v", "$.payload", "variant").alias("value"))
    level = _members(checkpointed(others))
    fields = level.drop("value")
    while not (nested := level.where("type = 'object'")).isEmpty():
        level = _members(nested)
        fields = fields.unionByName(level.drop("value"))
    found = alike.unionByName(fields.groupBy("path", "type").agg(F.count("*").alias("rows"), *span))
    read = [f"/{k}" for k, _ in PAYLOAD_FIELDS] + [f"/k/{k}" for k, _ in KLINE_FIELDS]
    total = found.groupBy("path", "type").agg(F.sum("rows").alias("rows"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return total.withColumn("in_bronze", F.col("path").isin(read))


def merged_replicas(flat: DataFrame) -> DataFrame:
    """Each distinct update of the flattened lines once, with its earliest receive time and number of ``copies``.

    Copies agree in every bronze column but ``ingestion_time``. They are combined before the shuffle.
    """
    same = [c for c in BRONZE_COLUMNS if c != "ingestion_time"]
    merged = flat.where(reject_class() == "accepted").groupBy(*same).agg(F.min("ingestion_time").alias("ingestion_time"), F.count("*").alias("copies"))
    return merged.select(*BRONZE_COLUMNS, "copies")


def receipts(raw: DataFrame) -> DataFrame:
    """``stream`` and ``ingestion_time`` of the landed envelopes whose stream is a JSON string."""
    def text(name):
        return F.when(F.col("_line").isNotNull(), F.col(f"_line.{name}")).otherwise(string_field(F.col("_v"), f"$.{name}"))

    texts = read_lines(raw, "value").select(text("stream").alias("_stream"), text("ingestion_time").alias("_text"))
    return texts.select(parse_once(F.col("_stream").alias("stream"), parse_iso_instant("_text").alias("ingestion_time"))).where("stream is not null and ingestion_time is not null")


def ingestion_times(raw: DataFrame) -> DataFrame:
    """Receive-time text of each envelope, the instant it denotes and its canonical UTC form."""
    parsed = raw.select("file_name", json_object("value").alias("_v")).select("file_name", parse_once(string_field(F.col("_v"), "$.ingestion_time").alias("ingestion_time_text")))
    parsed = parsed.where(F.col("ingestion_time_text").isNotNull()).withColumn("ingestion_time", parse_iso_instant("ingestion_time_text"))
    return parsed.select("file_name", "ingestion_time_text", "ingestion_time", iso_utc_micros("ingestion_time").alias("iso_utc"))


# Typed payload fields checked by the cast summary: (name as written, JSON path, cast).
CAST_FIELDS = [("E", "$.payload.E", "long")] + [
    (k, f"$.payload.k.{k}", kind)
    for k, kind in [
        ("t", "long"), ("T", "long"), ("f", "long"), ("L", "long"), ("n", "long"), ("x", "boolean"),
        ("o", "price"), ("h", "price"), ("l", "price"), ("c", "price"),
        ("v", "volume"), ("q", "volume"), ("V", "volume"), ("Q", "volume"),
    ]
]
_CASTERS = {"long": casts.to_long, "boolean": casts.to_boolean, "price": casts.to_price, "volume": casts.to_volume}


def payload_cast_summary(raw: DataFrame) -> DataFrame:
    """Per typed payload field: how many messages carry it and how many values fail the lenient cast."""
    parsed = raw.select(json_object("value").alias("_v")).where(has_object(F.col("_v"), "$.payload"))
    aggs = []
    for i, (name, path, kind) in enumerate(CAST_FIELDS):
        node = F.try_variant_get(F.col("_v"), path, "variant")
        present = node.isNotNull() & ~F.is_variant_null(node)
        value = _CASTERS[kind](F.try_variant_get(node, "$", "string"))
        aggs += [F.count_if(present).alias(f"p{i}"), F.count_if(present & value.isNull()).alias(f"f{i}")]
    totals = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(n).alias("field"), F.col(f"p{i}").alias("present"), F.col(f"f{i}").alias("failed")) for i, (n, _, _) in enumerate(CAST_FIELDS)])
    return totals.select(F.inline(rows)).orderBy("ord").select("field", "present", "failed")


def landing_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: partition, line count, valid line count and the span of receive times."""
    flat = flatten_landed(raw)
    valid = F.col(LINE_STATUS) != "invalid_json"
    return flat.groupBy(
        F.col("landing_symbol").alias("symbol"), F.col("landing_date").alias("date"), F.col("landing_hour").alias("hour"), "file_name"
    ).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(valid).alias("valid_count"),
        F.min(F.when(valid, F.col("ingestion_time"))).alias("min_ingestion_time"),
        F.max(F.when(valid, F.col("ingestion_time"))).alias("max_ingestion_time"),
    )


def reject_class() -> Column:
    """First class that applies: invalid_json, no_payload, no_kline, no_start, no_symbol, accepted."""
    status = F.col(LINE_STATUS)
    return (
        F.when(status != "ok", status)
        .when(F.col("kline_start_time_ms").isNull(), F.lit("no_start"))
        .when(F.col("symbol").isNull(), F.lit("no_symbol"))
        .otherwise(F.lit("accepted"))
    )


REJECT_CLASSES = ["invalid_json", "no_payload", "no_kline", "no_start", "no_symbol", "accepted"]


def reject_report(raw: DataFrame) -> DataFrame:
    """Per landed partition: total lines and the count of each acceptance class."""
    flat = flatten_landed(raw)
    flat = flat.withColumn("_class", reject_class())
    return flat.groupBy(
        F.col("landing_symbol").alias("symbol"), F.col("landing_date").alias("date"), F.col("landing_hour").alias("hour")
    ).agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col("_class") == c).alias(c) for c in REJECT_CLASSES])


def unknown_symbol_recovery(raw: DataFrame) -> DataFrame:
    """Lines filed under ``UNKNOWN``: per payload symbol and landing hour, lines, candle updates, recoverable."""
    flat = flatten_landed(raw.where(F.col("symbol") == "UNKNOWN"))
    rows = flat.where(F.col(LINE_STATUS) != "invalid_json")
    start = F.col("kline_start_time_ms").isNotNull()
    return rows.groupBy(F.col("symbol").alias("payload_symbol"), F.col("landing_date").alias("date"), F.col("landing_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(start).alias("candle_updates"),
        F.count_if(start & F.col("symbol").isNotNull()).alias("recoverable"),
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Per symbol and candle day: rows, distinct line texts and distinct updates (receive time ignored)."""
    flat = flatten_landed(raw, with_value=True)
    rows = flat.where((F.col(LINE_STATUS) != "invalid_json") & F.col("symbol").isNotNull() & F.col("date").isNotNull())
    update_cols = [c for c in flat.columns if c not in ("ingestion_time", LINE_STATUS, "value", "file_name") and not c.startswith("landing_")]
    per_line = rows.groupBy("symbol", "date", "value").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*update_cols)).alias("_u"))
    per_update = per_line.groupBy("symbol", "date", "_u").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_lines"))
    return per_update.groupBy("symbol", "date").agg(
        F.sum("_n").alias("rows"), F.sum("_lines").alias("distinct_lines"), F.count(F.lit(1)).alias("distinct_updates")
    )


def update_profile(bronze_like: DataFrame) -> DataFrame:
    """Per candle key: updates, closed and open updates, first/last receive time and event time."""
    rows = bronze_like.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("kline_start_time_ms").isNotNull())
    closed = F.coalesce(F.col("is_closed"), F.lit(False))
    return rows.groupBy("symbol", "interval", "kline_start_time_ms").agg(
        F.count(F.lit(1)).alias("update_count"),
        F.count_if(closed).alias("closed_count"),
        F.count_if(~closed).alias("open_count"),
        F.min("ingestion_time").alias("first_ingestion_time"),
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.min("event_time_ms").alias("first_event_ms"),
        F.max("event_time_ms").alias("last_event_ms"),
    )


def activity_spans(bronze_like: DataFrame) -> DataFrame:
    """Per symbol: first and last candle start, distinct candles, updates and closed candles."""
    rows = bronze_like.where(F.col("symbol").isNotNull() & F.col("kline_start_time_ms").isNotNull())
    per_start = rows.groupBy("symbol", "kline_start_time_ms").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.coalesce(F.col("is_closed"), F.lit(False))).alias("_closed")
    )
    return per_start.groupBy("symbol").agg(
        F.min("kline_start_time_ms").alias("first_start_ms"),
        F.max("kline_start_time_ms").alias("last_start_ms"),
        F.count(F.lit(1)).alias("candle_count"),
        F.sum("_n").alias("update_count"),
        F.count_if("_closed").alias("closed_candles"),
    )


def _landing_ms() -> Column:
    return partition_hour_ms(F.col("landing_date"), F.col("landing_hour"))


def late_landings(raw: DataFrame) -> DataFrame:
    """Per symbol and candle hour: updates, those landed in a later hour, those beyond one hour of lookahead."""
    flat = flatten_landed(raw)
    rows = flat.where(F.col("symbol").isNotNull() & F.col("kline_start_time_ms").isNotNull())
    lateness = ((_landing_ms() - floor_to("kline_start_time_ms", MS_PER_HOUR)) / MS_PER_HOUR).cast("int")
    rows = rows.withColumn("_late_h", lateness)
    return rows.groupBy("symbol", "date", "hour").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("_late_h") > 0).alias("late_updates"),
        F.count_if(F.col("_late_h") >= 2).alias("beyond_lookahead"),
        F.coalesce(F.max(F.when(F.col("_late_h") > 0, F.col("_late_h"))), F.lit(0)).alias("max_lateness_hours"),
    )


def rerun_plan(raw: DataFrame, lookahead_hours: int = 1) -> DataFrame:
    """Candle hours whose updates landed beyond the lookahead of an hourly load.

    Per candle hour (all symbols): the rows a load with ``lookahead_hours`` misses,
    the symbols they belong to, and the lookahead a rerun needs to include every
    landed update of that hour.
    """
    flat = flatten_landed(raw)
    rows = flat.where(F.col("symbol").isNotNull() & F.col("kline_start_time_ms").isNotNull())
    lateness = ((_landing_ms() - floor_to("kline_start_time_ms", MS_PER_HOUR)) / MS_PER_HOUR).cast("int")
    missed = rows.withColumn("_late_h", lateness).where(F.col("_late_h") > lookahead_hours)
    return missed.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("missed_rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.max("_late_h").alias("lookahead_needed"),
    )


def landing_delays(raw: DataFrame) -> DataFrame:
    """Per symbol and candle hour: delay from candle close to receipt of its closed updates."""
    flat = flatten_landed(raw)
    rows = flat.where(
        F.col("symbol").isNotNull() & F.col("kline_close_time_ms").isNotNull()
        & F.col("ingestion_time").isNotNull() & F.coalesce(F.col("is_closed"), F.lit(False))
    )
    rows = rows.withColumn("_delay", epoch_ms("ingestion_time") - F.col("kline_close_time_ms"))
    later = _landing_ms() > floor_to("kline_start_time_ms", MS_PER_HOUR)
    return rows.groupBy("symbol", "date", "hour").agg(
        F.count(F.lit(1)).alias("closed_updates"),
        F.min("_delay").alias("min_delay_ms"),
        F.max("_delay").alias("max_delay_ms"),
        F.avg("_delay").alias("avg_delay_ms"),
        F.count_if(later).alias("landed_next_hour"),
    )


def partition_drift(raw: DataFrame) -> DataFrame:
    """Landed lines whose directory symbol differs from their payload symbol, per pair."""
    flat = flatten_landed(raw)
    rows = flat.where((F.col(LINE_STATUS) != "invalid_json") & ~F.col("landing_symbol").eqNullSafe(F.col("symbol")))
    return rows.groupBy(F.col("landing_symbol").alias("partition_symbol"), F.col("symbol").alias("payload_symbol")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def daily_report(raw: DataFrame) -> DataFrame:
    """Per landing date: lines, files, partitions, rejects, UNKNOWN lines, symbols and late lines."""
    flat = flatten_landed(raw)
    late = F.col("kline_start_time_ms").isNotNull() & (F.col("kline_start_time_ms") < _landing_ms())
    return flat.groupBy(F.col("landing_date").alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct("landing_symbol", "landing_hour").alias("partitions"),
        F.count_if(F.col(LINE_STATUS) == "invalid_json").alias("rejects"),
        F.count_if(F.col("landing_symbol") == "UNKNOWN").alias("unknown_lines"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(late).alias("late_lines"),
    )


def distinct_per_landing_hour(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per landing hour: exact line count and HyperLogLog estimates of distinct symbols and candles."""
    flat = flatten_landed(raw)
    key_ok = F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("kline_start_time_ms").isNotNull()
    candle = F.when(key_ok, F.xxhash64("symbol", "interval", "kline_start_time_ms"))
    return flat.groupBy(F.col("landing_date").alias("date"), F.col("landing_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols"),
        F.approx_count_distinct(candle, rsd).alias("approx_candles"),
    )


def heavy_symbols(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Per landing date, symbols carrying at least ``share`` of the date's updates, with their counts.

    Counts are exact: a grouped count is combined on the map side, so it is as
    cheap as a sketch and never misses or over-reports a symbol.
    """
    flat = flatten_landed(raw)
    rows = flat.where((F.col(LINE_STATUS) != "invalid_json") & F.col("symbol").isNotNull())
    per_symbol = rows.groupBy(F.col("landing_date").alias("date"), "symbol").agg(F.count(F.lit(1)).alias("approx_updates"))
    totals = per_symbol.groupBy("date").agg(F.sum("approx_updates").alias("total"))
    joined = per_symbol.join(totals, "date")
    return joined.where(F.col("approx_updates") >= F.col("total") * F.lit(share)).select("date", "symbol", "approx_updates", "total")


def latency_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and candle hour: exact count and approximate p50/p95/p99 of receive delay."""
    flat = flatten_landed(raw)
    rows = flat.where(
        F.col("symbol").isNotNull() & F.col("event_time_ms").isNotNull() & F.col("ingestion_time").isNotNull()
    ).withColumn("_delay", epoch_ms("ingestion_time") - F.col("event_time_ms"))
    q = F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy)
    out = rows.groupBy("symbol", "date", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("symbol", "date", "hour", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def replica_conflicts(raw: DataFrame) -> DataFrame:
    """Updates landed more than once whose copies disagree in candle values."""
    flat = flatten_landed(raw)
    key = ["symbol", "interval", "kline_start_time_ms", "event_time_ms"]
    rows = flat.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("kline_start_time_ms").isNotNull() & F.col("event_time_ms").isNotNull())
    version = F.struct(*[F.col(c) for c in ["open_price", "high_price", "low_price", "close_price", "base_volume", "quote_volume", "trade_count", "is_closed", "last_trade_id"]])
    per_version = rows.groupBy(*key, version.alias("_version")).agg(F.count(F.lit(1)).alias("_n"))
    per_update = per_version.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
    return per_update.where(F.col("versions") >= 2)


def utc_hour_buckets(bronze: DataFrame) -> DataFrame:
    starts = bronze.where(F.col("kline_start_time_ms").isNotNull()).select("kline_start_time_ms").distinct()
    ms = F.col("kline_start_time_ms")
    return starts.select("kline_start_time_ms", utc_date_of_ms(ms).alias("date"), utc_hour_of_ms(ms).alias("hour"), floor_to(ms, MS_PER_HOUR).alias("hour_start_ms"))


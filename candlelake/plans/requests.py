"""Job requests: validate hour ranges and relate them to the landed data.

A request names a half-open UTC hour range ``[start, end)`` by four strings and
optionally one symbol (NULL means all symbols).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.functions.timeutil import MS_PER_DAY, MS_PER_HOUR, exact_timestamp, floor_to, partition_hour_ms

PARAMETERS = ["start_date", "start_hour", "end_date", "end_hour"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _date_ms(c: Column) -> Column:
    text = F.trim(c)
    day = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & day.isNotNull(), F.unix_date(day).cast("long") * MS_PER_DAY)


def _hour_ms(c: Column) -> Column:
    text = F.trim(c)
    hour = text.try_cast("int")
    return F.when(text.rlike(r"^[0-9]{1,2}$") & hour.between(0, 23), hour.cast("long") * MS_PER_HOUR)


def plan(requests: DataFrame) -> DataFrame:
    """Each request's status (missing_parameter, invalid_value, empty_range, ok) and the range it covers."""
    missing = F.lit(False)
    for p in PARAMETERS:
        missing = missing | _blank(F.col(p))
    start = _date_ms(F.col("start_date")) + _hour_ms(F.col("start_hour"))
    end = _date_ms(F.col("end_date")) + _hour_ms(F.col("end_hour"))
    staged = requests.select("*", start.alias("_start_ms"), end.alias("_end_ms"), missing.alias("_missing"))
    both = F.col("_start_ms").isNotNull() & F.col("_end_ms").isNotNull()
    status = (
        F.when(F.col("_missing"), F.lit("missing_parameter"))
        .when(~both, F.lit("invalid_value"))
        .when(F.col("_start_ms") >= F.col("_end_ms"), F.lit("empty_range"))
        .otherwise(F.lit("ok"))
    )
    return staged.select(
        "run_id", "symbol", "trigger", "as_of", status.alias("status"),
        F.when(both, exact_timestamp("_start_ms")).alias("range_start"),
        F.when(both, exact_timestamp("_end_ms")).alias("range_end"),
        F.when(status == "ok", ((F.col("_end_ms") - F.col("_start_ms")) / MS_PER_HOUR).cast("int")).alias("hour_count"),
        F.when(both, F.col("_start_ms")).alias("start_ms"),
        F.when(both, F.col("_end_ms")).alias("end_ms"),
    )


def run_plan(requests: DataFrame) -> DataFrame:
    return plan(requests).select("run_id", "symbol", "trigger", "status", "range_start", "range_end", "hour_count")


def valid_requests(requests: DataFrame) -> DataFrame:
    return plan(requests).where(F.col("status") == "ok")


def request_hours(valid: DataFrame) -> DataFrame:
    """One row per valid request and whole hour of its range (``hour_ms``)."""
    hours = F.sequence(F.col("start_ms"), F.col("end_ms") - MS_PER_HOUR, F.lit(MS_PER_HOUR))
    return valid.select("run_id", "symbol", "as_of", "start_ms", "end_ms", F.explode(hours).alias("hour_ms"))


def landed_partitions(raw: DataFrame) -> DataFrame:
    """Distinct landed (symbol, hour) partitions, the hour as epoch milliseconds."""
    return raw.select(F.col("symbol"), partition_hour_ms(F.col("date"), F.col("hour")).alias("hour_ms")).distinct()


def coverage(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Every hour of every valid request, found or missing in the landed data, and whether all are missing."""
    hours = request_hours(valid_requests(requests))
    parts = landed_partitions(raw)
    by_symbol = parts.select("symbol", "hour_ms", F.lit(True).alias("_found_s"))
    any_symbol = parts.select("hour_ms").distinct().select("hour_ms", F.lit(True).alias("_found_any"))
    joined = hours.join(by_symbol, on=["symbol", "hour_ms"], how="left").join(any_symbol, on="hour_ms", how="left")
    found = F.when(F.col("symbol").isNull(), F.coalesce("_found_any", F.lit(False))).otherwise(F.coalesce("_found_s", F.lit(False)))
    per_hour = joined.select("run_id", "hour_ms", found.alias("found"))
    any_found = per_hour.groupBy("run_id").agg(F.max("found").alias("_any"))
    return per_hour.join(any_found, "run_id").select(
        "run_id", exact_timestamp("hour_ms").alias("hour_start"), "found", (~F.col("_any")).alias("all_missing")
    )


def overlaps(requests: DataFrame) -> DataFrame:
    """Pairs of valid requests sharing a symbol (or all symbols) whose ranges intersect.

    Each pair is found once, at the later of the two start hours: the request
    starting later contributes only that hour and is equi-joined to the hours of
    the other by symbol, so the join never forms pairs that do not overlap. Requests
    for all symbols meet the others by hour alone, as each of these pairs counts.
    """
    valid = valid_requests(requests).select("run_id", "symbol", "start_ms", "end_ms")
    hours = request_hours(valid_requests(requests)).select(
        F.col("run_id").alias("e_id"), F.col("symbol").alias("e_sym"), F.col("start_ms").alias("e_start"), F.col("end_ms").alias("e_end"), "hour_ms"
    )
    later = valid.select(F.col("run_id").alias("l_id"), F.col("symbol").alias("l_sym"), F.col("start_ms").alias("hour_ms"), F.col("end_ms").alias("l_end"))
    both_named = hours.join(later.withColumn("e_sym", F.col("l_sym")), on=["e_sym", "hour_ms"])
    earlier_for_all = hours.where(F.col("e_sym").isNull()).join(later, on="hour_ms")
    later_for_all = hours.where(F.col("e_sym").isNotNull()).join(later.where(F.col("l_sym").isNull()), on="hour_ms")
    pairs = both_named.unionByName(earlier_for_all).unionByName(later_for_all).where(
        (F.col("e_start") < F.col("hour_ms")) | ((F.col("e_start") == F.col("hour_ms")) & (F.col("e_id") < F.col("l_id")))
    )
    overlap_end = F.least("e_end", "l_end")
    return pairs.select(
        F.least("e_id", "l_id").alias("run_id_a"),
        F.greatest("e_id", "l_id").alias("run_id_b"),
        exact_timestamp("hour_ms").alias("overlap_start"),
        exact_timestamp(overlap_end).alias("overlap_end"),
        ((overlap_end - F.col("hour_ms")) / MS_PER_HOUR).cast("int").alias("overlap_hours"),
    )


def uncovered_hours(requests: DataFrame, candle_rows: DataFrame) -> DataFrame:
    """Symbol and candle hours with landed updates that no valid request would load."""
    counts = candle_rows.where(F.col("symbol").isNotNull() & F.col("kline_start_time_ms").isNotNull()).groupBy(
        "symbol", floor_to("kline_start_time_ms", MS_PER_HOUR).alias("hour_ms")
    ).agg(F.count(F.lit(1)).alias("updates"))
    hours = request_hours(valid_requests(requests))
    for_symbol = hours.where(F.col("symbol").isNotNull()).select("symbol", "hour_ms").distinct()
    for_all = hours.where(F.col("symbol").isNull()).select("hour_ms").distinct()
    left = counts.join(for_symbol, on=["symbol", "hour_ms"], how="left_anti").join(for_all, on="hour_ms", how="left_anti")
    return left.select("symbol", exact_timestamp("hour_ms").alias("hour_start"), "updates")

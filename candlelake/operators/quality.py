"""Data-quality rules over bronze candle updates.

Each rule yields NULL when its inputs are incomplete (the row is not checked),
true when the row passes and false when it fails. ``required`` checks every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.schemas import BRONZE_COLUMNS

PRICES = ["open_price", "high_price", "low_price", "close_price"]
VOLUMES = ["base_volume", "quote_volume", "taker_buy_base_volume", "taker_buy_quote_volume"]
REQUIRED = ["symbol", "interval", "kline_start_time_ms", "kline_close_time_ms"] + PRICES + ["base_volume", "quote_volume"]

# Interval label units and their length in milliseconds.
INTERVAL_UNITS_MS = {"m": 60_000, "h": 3_600_000, "d": 86_400_000}


def interval_ms(label: Column) -> Column:
    """Width of an interval label such as ``1m``, ``4h`` or ``1d``; NULL for unknown labels."""
    count = F.regexp_extract(label, r"^([0-9]{1,9})([mhd])$", 1)
    unit = F.regexp_extract(label, r"^([0-9]{1,9})([mhd])$", 2)
    unit_ms = F.when(unit == "m", F.lit(INTERVAL_UNITS_MS["m"]))
    for u in ("h", "d"):
        unit_ms = unit_ms.when(unit == u, F.lit(INTERVAL_UNITS_MS[u]))
    n = F.when(count != "", count.cast("long"))
    return F.when(n > 0, n * unit_ms.cast("long"))


def _checked(inputs: list[str], passes: Column) -> Column:
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    return F.when(complete, passes)


def rule_columns() -> list[tuple[str, Column]]:
    """(rule name, pass flag) in report order."""
    width = interval_ms(F.col("interval"))
    lo, op, hi, cl = (F.col(c) for c in ("low_price", "open_price", "high_price", "close_price"))
    required = F.lit(True)
    for c in REQUIRED:
        required = required & F.col(c).isNotNull()
    start, close = F.col("kline_start_time_ms"), F.col("kline_close_time_ms")
    return [
        ("required", required),
        ("positive_prices", _checked(PRICES, (op > 0) & (hi > 0) & (lo > 0) & (cl > 0))),
        ("price_bounds", _checked(PRICES, (lo <= op) & (op <= hi) & (lo <= cl) & (cl <= hi))),
        ("non_negative_volumes", _checked(VOLUMES, F.greatest(*[F.col(v) < 0 for v in VOLUMES]) == F.lit(False))),
        (
            "taker_within_total",
            _checked(VOLUMES, (F.col("taker_buy_base_volume") <= F.col("base_volume")) & (F.col("taker_buy_quote_volume") <= F.col("quote_volume"))),
        ),
        ("aligned_start", _checked(["kline_start_time_ms", "interval"], F.coalesce(F.pmod(start, width) == 0, F.lit(False)))),
        (
            "close_matches",
            _checked(["kline_start_time_ms", "kline_close_time_ms", "interval"], F.coalesce(close == start + width - 1, F.lit(False))),
        ),
    ]


RULE_NAMES = ["required", "positive_prices", "price_bounds", "non_negative_volumes", "taker_within_total", "aligned_start", "close_matches"]


def with_rule_flags(df: DataFrame) -> DataFrame:
    return df.select("*", *[flag.alias(f"_rule_{name}") for name, flag in rule_columns()])


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per rule, in order: rows checked and rows failed. One aggregation pass, seven output rows."""
    flagged = with_rule_flags(bronze)
    aggs = []
    for name in RULE_NAMES:
        flag = F.col(f"_rule_{name}")
        aggs += [F.count(flag).alias(f"c_{name}"), F.count_if(~flag).alias(f"f_{name}")]
    totals = flagged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(n).alias("rule"), F.col(f"c_{n}").alias("checked_rows"), F.col(f"f_{n}").alias("failed_rows")) for i, n in enumerate(RULE_NAMES)])
    return totals.select(F.inline(rows)).orderBy("ord").select("rule", "checked_rows", "failed_rows")


def failed_rules(df: DataFrame) -> Column:
    names = [F.when(~F.col(f"_rule_{n}"), F.lit(n)) for n in RULE_NAMES]
    return F.array_compact(F.array(*names))


def split_quality(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with ``failed_rules``), bronze columns unchanged."""
    flagged = with_rule_flags(bronze).withColumn("failed_rules", failed_rules(bronze))
    quarantined = flagged.where(F.size("failed_rules") > 0).select(*BRONZE_COLUMNS, "failed_rules")
    passing = flagged.where(F.size("failed_rules") == 0).select(*BRONZE_COLUMNS)
    return passing, quarantined

"""The market as a whole, from hourly bars: an index for each quote currency and forecasts of price ranges.

Windows over a symbol or currency hold one row an hour, however much was traded.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.timeutil import MS_PER_DAY, MS_PER_HOUR, exact_timestamp
from candlelake.operators.context import QUOTES, quote_currency

#: Value that an index begins from.
INDEX_BASE = 1000.0


def with_hour_before(bars: DataFrame, *columns: str) -> DataFrame:
    """Hourly bars that have a bar of the same symbol exactly one hour earlier, with its ``columns`` as ``previous_*``."""
    earlier = bars.select("symbol", (F.col("bucket_start_ms") + MS_PER_HOUR).alias("bucket_start_ms"), *(F.col(c).alias(f"previous_{c}") for c in columns))
    return bars.join(earlier, ["symbol", "bucket_start_ms"])


def market_index(bars: DataFrame, quotes: Sequence[str] = QUOTES) -> DataFrame:
    """Hourly index of each quote currency from ``bars`` of one hour.

    An hour's change is the mean return of the symbols that also traded the hour before, weighted by that
    hour's quote volume. The index chains the changes; hours without any leave it as it was.
    """
    traded = with_hour_before(bars.select("symbol", "bucket_start_ms", "close", "quote_volume"), "close", "quote_volume")
    members = traded.where("close > 0 and previous_close > 0 and previous_quote_volume > 0").withColumn("quote", quote_currency("symbol", quotes)).where("quote is not null")
    weight = F.col("previous_quote_volume").cast("double")
    growth = F.col("close").cast("double") / F.col("previous_close").cast("double") - 1
    hours = members.groupBy("quote", F.col("bucket_start_ms").alias("hour_start_ms")).agg(F.count("*").alias("members"), (F.sum(weight * growth) / F.sum(weight)).alias("change"))
    so_far = Window.partitionBy("quote").orderBy("hour_start_ms").rowsBetween(Window.unboundedPreceding, 0)
    return hours.select(
        "quote", "hour_start_ms", exact_timestamp("hour_start_ms").alias("hour_start"), "members", "change", (INDEX_BASE * F.product(1 + F.col("change")).over(so_far)).alias("index_value")
    )


def range_forecasts(bars: DataFrame, split_ms: int | None = None) -> DataFrame:
    """Forecast of ln(high / low) for each hourly bar from ``split_ms`` on that has a bar the hour before.

    By default the latest third of the time is forecast. A linear model, fitted to the bars before
    ``split_ms``, weighs the last hour's range against the symbol's mean range of the last day and of all
    earlier bars, so nothing looks ahead. Without two successive bars to learn from, the last range is the forecast.
    """
    ranges = bars.where("low > 0 and high >= low").select("symbol", "bucket_start_ms", F.ln(F.col("high").cast("double") / F.col("low").cast("double")).alias("range"))
    if split_ms is None:
        first, last = ranges.agg(F.min("bucket_start_ms"), F.max("bucket_start_ms")).first()
        split_ms = first + -(-2 * (last - first) // 3) if first is not None else 0
    earlier = Window.partitionBy("symbol").orderBy("bucket_start_ms")
    means = ranges.select(
        "*",
        F.avg("range").over(earlier.rangeBetween(-MS_PER_DAY, -1)).alias("day_mean"),
        F.avg("range").over(earlier.rangeBetween(Window.unboundedPreceding, -1)).alias("long_mean"),
    )
    rows = VectorAssembler(inputCols=["previous_range", "day_mean", "long_mean"], outputCol="features").transform(with_hour_before(means, "range"))
    known, wanted = rows.where(F.col("bucket_start_ms") < split_ms), rows.where(F.col("bucket_start_ms") >= split_ms)
    if known.isEmpty():
        forecast = wanted.withColumn("forecast", F.col("previous_range"))
    else:
        forecast = LinearRegression(labelCol="range", predictionCol="forecast", regParam=1e-6).fit(known).transform(wanted)
    return forecast.select(
        "symbol", F.col("bucket_start_ms").alias("hour_start_ms"), F.col("range").alias("actual"), F.col("previous_range").alias("previous"), F.greatest("forecast", F.lit(0.0)).alias("forecast")
    )

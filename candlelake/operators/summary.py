"""Grouped summaries: the hourly candle-update summary and the FX example aggregate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_summary(bronze: DataFrame) -> DataFrame:
    """Per symbol and candle hour: update count and mean close price (as a double), sorted."""
    rows = bronze.where(F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("hour").isNotNull())
    return (
        rows.groupBy("symbol", "date", "hour")
        .agg(
            F.count(F.lit(1)).alias("update_count"),
            (F.sum("close_price").cast("double") / F.count("close_price")).alias("avg_close"),
        )
        .orderBy("symbol", "date", "hour")
    )


def rate_summary(rates: DataFrame, repartition_to: int | None = None) -> DataFrame:
    """Per currency pair: number of records and mean of non-null rates, sorted by pair.

    ``repartition_to`` hash-partitions the input by pair first, as the example job
    does; the aggregate already shuffles on the pair, so it is off by default.
    """
    if repartition_to:
        rates = rates.repartition(repartition_to, "currency_pair")
    return (
        rates.groupBy("currency_pair")
        .agg(F.count(F.lit(1)).alias("record_count"), F.avg("rate").alias("avg_rate"))
        .orderBy("currency_pair")
    )

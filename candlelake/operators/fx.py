"""FX rate reports: the example job's summary, day-over-day changes and latest rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_rates(rates: DataFrame) -> DataFrame:
    """One mean rate per pair and date over non-NULL rates; dates without one are dropped."""
    return rates.where(F.col("rate").isNotNull()).groupBy("currency_pair", "rate_date").agg(
        F.avg("rate").alias("rate"), F.count(F.lit(1)).alias("observations")
    )


def rate_changes(rates: DataFrame) -> DataFrame:
    """Each pair's daily rate with the previous available date's rate and the change from it."""
    daily = daily_rates(rates)
    w = Window.partitionBy("currency_pair").orderBy("rate_date")
    prev_rate = F.lag("rate").over(w)
    with_prev = daily.select("currency_pair", "rate_date", "rate", F.lag("rate_date").over(w).alias("prev_date"), prev_rate.alias("_prev_rate"))
    change = F.col("rate") - F.col("_prev_rate")
    return with_prev.select(
        "currency_pair", "rate_date", "rate", "prev_date",
        change.alias("change"),
        F.when(F.col("_prev_rate") != 0, change / F.col("_prev_rate")).alias("pct_change"),
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """Latest date with a non-NULL rate per pair, its mean rate and the number of observations."""
    daily = daily_rates(rates)
    best = daily.groupBy("currency_pair").agg(F.max(F.struct("rate_date", "rate", "observations")).alias("_b"))
    return best.select("currency_pair", "_b.rate_date", "_b.rate", "_b.observations")

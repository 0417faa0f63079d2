"""Silver: one final candle per key, built from bronze updates.

The best row per key is chosen with a grouped ``max`` over a struct of the ranking
columns followed by the whole row. The aggregate runs partially on the map side,
so a candle received many times (replays, several collectors) is reduced before
the shuffle and no key, however hot, lands whole in one task. The trailing row
struct makes ties deterministic without changing which rows rank first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlelake.schemas import BRONZE_COLUMNS, CANDLE_KEY


def key_present(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("kline_start_time_ms").isNotNull())


def is_closed_true(c: str = "is_closed") -> Column:
    """A NULL flag counts as not closed."""
    return F.coalesce(F.col(c), F.lit(False))


def latest_update_rank() -> list[Column]:
    """Greatest event time, then last trade id, then receive time; NULLs rank lowest."""
    return [F.col("event_time_ms"), F.col("last_trade_id"), F.col("ingestion_time")]


def best_per_key(df: DataFrame, rank: list[Column], key: list[str] = CANDLE_KEY, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``rank`` tuple is greatest (NULL lowest), unchanged.

    Key columns come from the grouping itself, so the result stays hash-partitioned
    by ``key`` and later joins or groupings on the key need no new shuffle.
    """
    columns = columns or df.columns
    ranked = [c.alias(f"_r{i}") for i, c in enumerate(rank)]
    row = F.struct(*[F.col(c) for c in columns]).alias("_row")
    best = F.max(F.struct(*ranked, row)).alias("_best")
    picked = [F.col(c) if c in key else F.col(f"_best._row.{c}").alias(c) for c in columns]
    return df.groupBy(*key).agg(best).select(*picked)


def closed_candles(bronze: DataFrame) -> DataFrame:
    """Bronze updates that mark their candle closed (NULL is not closed); rows unchanged."""
    return bronze.where(is_closed_true())


def final_candles(bronze: DataFrame) -> DataFrame:
    """One row per candle key, preferring a closed update, then the latest one."""
    rows = key_present(bronze).select(*BRONZE_COLUMNS)
    return best_per_key(rows, [is_closed_true()] + latest_update_rank())


def silver_candles(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Silver: closed updates with a full key, reduced to the latest one per key.

    With ``columns``, only the candle key and these columns are read and returned.
    """
    wanted = [c for c in BRONZE_COLUMNS if columns is None or c in columns or c in CANDLE_KEY]
    return best_per_key(key_present(closed_candles(bronze)), latest_update_rank(), columns=wanted)


def backfill(silver: DataFrame, supplied: DataFrame) -> DataFrame:
    """Silver plus supplied closed candles for keys silver lacks, tagged with ``origin``.

    Supplied rows are reduced the silver way first; existing silver rows always win.
    The anti join shuffles both sides on the candle key, which is unique in each.
    """
    reduced = silver_candles(supplied)
    fill = reduced.join(silver.select(*CANDLE_KEY), on=CANDLE_KEY, how="left_anti")
    return silver.withColumn("origin", F.lit("silver")).unionByName(fill.withColumn("origin", F.lit("supplied")))


def upsert(existing: DataFrame, batch: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Merge a batch of bronze updates into silver by candle key.

    Candidates are the existing row and the batch's closed updates with a full key;
    the latest-update rank decides and the existing row wins exact ties. Repeating a
    batch, or splitting it, gives the same table. With ``keep_origin`` the result
    carries ``_existing`` (1 when the stored row was kept), so rows with 0 are
    exactly the keys the batch added or changed.
    """
    cand = key_present(closed_candles(batch)).select(*BRONZE_COLUMNS)
    both = existing.select(*BRONZE_COLUMNS).withColumn("_existing", F.lit(1)).unionByName(cand.withColumn("_existing", F.lit(0)))
    columns = BRONZE_COLUMNS + (["_existing"] if keep_origin else [])
    return best_per_key(both, latest_update_rank() + [F.col("_existing")], columns=columns)

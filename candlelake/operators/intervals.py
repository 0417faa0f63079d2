"""Joins on time: the last value known at an instant, and ranges that overlap.

Both cut time into fixed stretches and join on them, so no key's whole history
has to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.sequences import running_max


def join_as_of(rows: DataFrame, facts: DataFrame, by: list[str], at: str, value: str, bucket: int) -> DataFrame:
    """``rows`` with ``value``: the greatest one among the ``facts`` of equal ``by`` whose ``at`` is not later.

    Where ``value`` is a struct that begins with a time, this is the latest fact known at that
    moment, however old. NULL if there was none, or if a key or the row's own ``at`` is NULL.
    ``at`` is a whole number; ``bucket`` is how much of it one task orders for a key.
    """
    asked = rows.select(*by, at).distinct().withColumn(value, F.lit(None).cast(facts.schema[value].dataType))
    known = asked.unionByName(facts.select(*by, at, value)).dropna(subset=[*by, at])
    instants = known.groupBy(*by, at).agg(F.max(value).alias("_own"))
    latest = running_max(instants, by, at, "_own", bucket, out=value)
    return rows.join(latest.select(*by, at, value), on=[*by, at], how="left")


def join_overlapping(left: DataFrame, right: DataFrame, by: list[str], left_span: tuple[str, str], right_span: tuple[str, str], cell: int) -> DataFrame:
    """Pairs of rows of equal ``by`` whose half-open spans [start, end) share more than an instant, each pair once.

    Spans are whole numbers of any length. Each row goes to all cells of length ``cell`` that it
    touches, and a pair is formed only in the first cell that both touch.
    """

    def celled(rows: DataFrame, span: tuple[str, str], first: str) -> DataFrame:
        begin, last = (F.floor(c / cell) for c in (F.col(span[0]), F.col(span[1]) - 1))
        return rows.where(F.col(span[0]) < F.col(span[1])).withColumn(first, begin).withColumn("_cell", F.explode(F.sequence(begin, last)))

    pairs = celled(left, left_span, "_left_first").join(celled(right, right_span, "_right_first"), on=[*by, "_cell"])
    first = F.col("_cell") == F.greatest("_left_first", "_right_first")
    shared = F.greatest(left_span[0], right_span[0]) < F.least(left_span[1], right_span[1])
    return pairs.where(first & shared).drop("_cell", "_left_first", "_right_first")

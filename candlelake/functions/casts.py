"""Lenient casts from JSON scalar text to the bronze column types.

A value that does not fit its type becomes NULL instead of failing the job, so a
single dirty message never stops a load.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlelake.schemas import PRICE, VOLUME


def to_long(text: Column) -> Column:
    """Whole numbers in any JSON form (``5``, ``5.0``, ``1e1``), quoted or not; ``1.5`` and junk give NULL."""
    number = text.try_cast("decimal(38,10)")
    return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def to_price(text: Column) -> Column:
    """decimal(20,8), rounded half up; NULL for non-numbers or overflow."""
    return text.try_cast(PRICE)


def to_volume(text: Column) -> Column:
    """decimal(28,8), rounded half up; NULL for non-numbers or overflow."""
    return text.try_cast(VOLUME)


def to_boolean(text: Column) -> Column:
    """JSON ``true``/``false`` (or the same words quoted); anything else is NULL."""
    word = F.lower(F.trim(text))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))

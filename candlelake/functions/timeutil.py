"""UTC time arithmetic on epoch milliseconds and microseconds.

Partition strings and canonical timestamps are derived by integer arithmetic, so
no value depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400_000_000
#: Epoch milliseconds of the years 1 to 9999, which dates as ``yyyy-MM-dd`` can name.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def datable(ms) -> Column:
    """Epoch milliseconds within the years 1 to 9999; NULL for others."""
    ms = _col(ms)
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


def floor_to(c, width_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ms`` holding epoch value ``c``."""
    c = _col(c)
    return c - F.pmod(c, F.lit(width_ms))


def whole_second_timestamp(ms) -> Column:
    """Instant of epoch milliseconds ``ms`` with the sub-second part dropped (truncation toward zero); NULL beyond year 9999."""
    ms = datable(ms)
    return F.timestamp_millis(ms - ms % F.lit(MS_PER_SECOND))


def exact_timestamp(ms) -> Column:
    """Instant of epoch milliseconds ``ms``, milliseconds kept; NULL beyond year 9999."""
    return F.timestamp_millis(datable(ms))


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of epoch milliseconds as ``yyyy-MM-dd`` text; NULL beyond year 9999."""
    days = (floor_to(datable(ms), MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour_of_ms(ms) -> Column:
    """UTC hour of day of epoch milliseconds as two-digit text; NULL where the date is."""
    hour = F.floor(F.pmod(datable(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_hour_number_of_ms(ms) -> Column:
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part dropped."""
    return F.unix_millis(_col(ts))


def partition_hour_ms(date, hour) -> Column:
    """Epoch milliseconds of the UTC hour named by partition strings ``date`` and ``hour``.

    Null when either part is not a valid date or hour.
    """
    day = F.unix_date(F.try_to_date(_col(date), "yyyy-MM-dd"))
    hour_num = _col(hour).try_cast("int")
    valid_hour = hour_num.between(0, 23)
    return F.when(valid_hour, day.cast("long") * MS_PER_DAY + hour_num.cast("long") * MS_PER_HOUR)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _utc_parts(ts):
    us = F.unix_micros(_col(ts))
    day_us = F.pmod(us, F.lit(US_PER_DAY))
    date = F.date_from_unix_date(((us - day_us) / F.lit(US_PER_DAY)).cast("int")).cast("string")
    secs = F.floor(day_us / F.lit(US_PER_SECOND)).cast("long")
    frac = F.pmod(us, F.lit(US_PER_SECOND))
    clock = F.concat(
        _two(F.floor(secs / 3600)), F.lit(":"), _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"), _two(F.pmod(secs, F.lit(60))),
    )
    return date, clock, frac


def iso_utc_micros(ts) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, always six fraction digits."""
    date, clock, frac = _utc_parts(ts)
    text = F.concat(date, F.lit("T"), clock, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("+00:00"))
    return F.when(_col(ts).isNotNull(), text)


def iso_utc_compact(ts) -> Column:
    """ISO-8601 UTC text that omits a zero fraction, as the landing envelope writes it."""
    date, clock, frac = _utc_parts(ts)
    fraction = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    text = F.concat(date, F.lit("T"), clock, fraction, F.lit("+00:00"))
    return F.when(_col(ts).isNotNull(), text)


# ISO-8601 receive time: date, time, optional fraction of up to six digits, numeric offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"


def parse_iso_instant(text) -> Column:
    """Exact instant of ISO-8601 text with a numeric offset; null for anything else."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))

"""Days and hours in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_hour(ts: Column) -> Column:
    """The instant at which a timestamp's UTC hour begins."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.round((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def hour_bucket(ts: Column) -> Column:
    """The ``yyyy-MM-dd--HH`` folder name of a timestamp's UTC hour."""
    hour = F.floor(F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) / HOUR_MICROS)
    return F.concat(utc_day(ts).cast("string"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))

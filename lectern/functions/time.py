"""UTC calendar fields of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(c) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_month(c) -> Column:
    """The first day of the timestamp's UTC month."""
    return F.trunc(utc_date(c), "month")


def utc_text(c) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` for a time in this form or a day as YYYY-MM-DD or MM/DD/YYYY; null for anything else.

    The results sort by time.  Days and times that do not exist give null.
    """
    text = F.regexp_replace(_col(c), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    formed = text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3])(:[0-5][0-9]){2}Z)?\z")
    day = F.substring(text, 1, 10)
    time = F.when(F.length(text) == 10, F.lit("T00:00:00Z")).otherwise(F.substring(text, 11, 10))
    return F.when(formed & day.try_cast("date").isNotNull(), F.concat(day, time))

"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    )


def epoch_month(seconds: Column) -> Column:
    """UTC `YYYY-MM` of epoch seconds; null stays null, and so do times beyond the years 1 to 9999."""
    seconds = F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    return F.when(seconds.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))

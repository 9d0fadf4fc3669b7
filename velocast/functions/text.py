"""Text normalisation that is Unicode-aware (Java regex `(?U)` classes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised serials that carry no identity and are ignored when matching.
PLACEHOLDER_SERIALS: list[str] = ["", "UNKNOWN", "HIDDEN"]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes spaces only)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_serial(c: Column) -> Column:
    """Serial without any white space, upper-cased; null for placeholders."""
    norm = F.upper(F.regexp_replace(c, r"(?U)\s+", ""))
    return F.when(~norm.isin(*PLACEHOLDER_SERIALS), norm)


def status_class(status: Column) -> Column:
    """HTTP status class such as `2xx`, or `none` when no response came."""
    return F.when(status.isNull(), F.lit("none")).otherwise(
        F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))
    )


def is_2xx(status: Column) -> Column:
    return status.between(200, 299) & status.isNotNull()

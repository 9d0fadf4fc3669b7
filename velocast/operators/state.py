"""Current state and version history of bikes, from repeated and edited messages.

The same bike is published many times. Its *latest state* is the message with
the greatest `registration_updated_at` (null lowest), ties broken by later
`ts`, then greater `partition`, then greater `offset`. Its *versions* are the
distinct `(id, registration_updated_at)` pairs, each represented by its first
arrival by `(ts, partition, offset)`.

Both are single aggregations with `max_by`/`min_by` over an ordering
struct. They combine partially on the map side, so a bike that holds a large
share of all messages never funnels its rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.sequence import with_sequence


def latest_order() -> Column:
    """Ordering struct: greatest wins; a null registration_updated_at sorts lowest."""
    rua = F.col("registration_updated_at")
    return F.struct(
        rua.isNotNull().alias("has_rua"),
        rua.alias("rua"),
        F.col("ts").alias("ts"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
    )


def latest_state(
    bikes: DataFrame, fields: Sequence[str], key: str = "id", extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per bike id: the chosen record's partition, offset and `fields`.

    `extra` adds named aggregates over all of a bike's messages in the same pass.
    """
    payload = [c for c in ("partition", "offset", *fields) if c != key]
    payload = list(dict.fromkeys(payload))
    extra = extra or {}
    agg = bikes.groupBy(key).agg(
        F.max_by(F.struct(*payload), latest_order()).alias("_s"),
        *[c.alias(n) for n, c in extra.items()],
    )
    return agg.select(key, *[F.col("_s").getField(c).alias(c) for c in payload], *extra.keys())


def first_arrival_order() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("partition").alias("partition"), F.col("offset").alias("offset"))


def distinct_versions(bikes: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """One row per (id, registration_updated_at): first record and its copy count.

    A null registration_updated_at is one group per id, as grouping keeps nulls together.
    """
    payload = list(dict.fromkeys(["partition", "offset", "ts", *fields]))
    agg = bikes.groupBy("id", "registration_updated_at").agg(
        F.min_by(F.struct(*payload), first_arrival_order()).alias("_s"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "id", "registration_updated_at", *[F.col("_s").getField(c).alias(c) for c in payload], "copies"
    )


def consecutive_versions(bikes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pairs of consecutive versions of each bike, ordered by registration_updated_at.

    Versions with a null registration_updated_at have no place in the order and
    are left out. Output: id, registration_updated_at of the newer version and
    `old_<f>` / `new_<f>` for each field.

    Instead of a window per bike, which would order all versions of a very
    active bike in one task, the versions are range-sorted by (id,
    registration_updated_at) across partitions and numbered globally; each
    version then meets its predecessor through an equi-join on that number,
    which is one-to-one and cannot be skewed by any bike.
    """
    versions = distinct_versions(bikes.where(F.col("registration_updated_at").isNotNull()), fields)
    numbered = with_sequence(
        versions.select("id", "registration_updated_at", *fields), ["id", "registration_updated_at"], "_n"
    )
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col("id").alias("_prev_id"), *[F.col(f).alias(f"old_{f}") for f in fields]
    )
    pairs = numbered.join(prev, "_n").where(F.col("id") == F.col("_prev_id"))
    return pairs.select(
        "id", "registration_updated_at", *[f"old_{f}" for f in fields], *[F.col(f).alias(f"new_{f}") for f in fields]
    )

"""Joins whose keys may have very many rows on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_PAIRS = 2_000_000  # of one key in one task, about


def join_spread(rows: DataFrame, others: DataFrame, on: Sequence[str], most: int = MOST_PAIRS) -> DataFrame:
    """Inner join in which a key with more than `most` pairs is dealt over many tasks.

    Such a key's rows are split into parts by their hash, and each part meets a copy of the key's `others`,
    which should be the smaller side. Null keys match nothing.
    """
    on = list(on)
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).join(others.groupBy(*on).agg(F.count(F.lit(1)).alias("_others")), on)
    parts = F.least(F.ceil(F.col("_rows") * F.col("_others") / most), F.col("_rows"))
    # At most one key for every `most` pairs of the result.
    large = F.broadcast(counts.select(*on, parts.alias("_parts")).where("_parts > 1"))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0))
    # A set number of partitions, as adaptive execution would merge small ones however many pairs they make.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.join(large, on, "left").withColumn("_part", part).drop("_parts").repartition(tasks, *on, "_part")
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))
    return dealt.join(others.join(large, on, "left").withColumn("_part", copies).drop("_parts"), [*on, "_part"]).drop("_part")

"""Dense sequence numbers, running totals and last values in a global order, computed without a single-partition window.

The frame is range-sorted across partitions and checkpointed, so partition
contents are fixed. Row counts per partition (one small row per partition)
give each partition's starting number, and each row adds its position within
its partition, which `monotonically_increasing_id` carries in its low 33 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_sequence(df: DataFrame, order: Sequence[Column | str], col: str = "seq", start: int = 0) -> DataFrame:
    """Add `col` = start, start+1, ... following `order` (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of `ranked`: its size is bounded by the partition count.
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(col, F.lit(start) + F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_pid", "_mid", "_off")
    )


def running_total(rows: DataFrame, group: str, order: Sequence[str], amount: str, name: str = "before") -> DataFrame:
    """Add `name`: the sum of `amount` over the earlier rows of the same group (null is a group).

    Rows are range-partitioned by group and order, so that a group of any size
    spreads over many partitions. Each partition adds up its own rows, starting from
    the totals of the partitions before it, of which there is one row each.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = placed.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(group).alias("_group"), F.col("_part").alias("_p"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_own", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p"))
    return (
        placed.join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_own"))
        .drop("_part", "_own", "_group", "_p", "_start")
    )


def running_last(rows: DataFrame, group: Sequence[str], order: str, values: dict[str, Column]) -> DataFrame:
    """Add `before_<name>` and `upto_<name>`: each value's newest non-null state before a row, and with it.

    Like `running_total`, this spreads a group of any size over many partitions, and each starts from the last
    values of the partitions before it. Group columns must not be null, and `order` must be unique in a group.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    ends = placed.groupBy(*group, "_part").agg(
        *[F.max_by(v, F.when(v.isNotNull(), F.col(order))).alias(f"_end_{name}") for name, v in values.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*group, "_part", *[F.last(f"_end_{name}", True).over(earlier).alias(f"_start_{name}") for name in values])
    inside = Window.partitionBy(*group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    known = placed.select("*", *[F.last(v, True).over(inside).alias(f"_in_{name}") for name, v in values.items()])
    before = {name: F.coalesce(f"_in_{name}", f"_start_{name}") for name in values}
    return known.join(starts, [*group, "_part"]).select(
        *rows.columns,
        *[b.alias(f"before_{name}") for name, b in before.items()],
        *[F.coalesce(values[name], b).alias(f"upto_{name}") for name, b in before.items()],
    )

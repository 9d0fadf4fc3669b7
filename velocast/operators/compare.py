"""Find where two tables differ, without a shared history and without joining them whole.

Both tables are summed up by ranges of their key, and only ranges whose checksums differ
are split further, level by level. What is left is a condition on the key that Parquet
readers can use to skip the rest, best on tables that are stored in the order of their key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BITS = 10  # up to about this power of two of ranges at first
SPLIT_BITS = 5  # and of parts of each differing range after that
MOST_CONDITIONS = 50
MOST_RANGES = 512  # differing ranges that are split further; beyond that they are taken as they are


def _sums(table: DataFrame, key: str, shift: int, name: str) -> DataFrame:
    row = F.xxhash64(*[F.col(c) for c in sorted(table.columns)]).cast("decimal(20,0)")
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in sorted(table.columns)])
    return table.groupBy(F.shiftright(key, shift).alias("part")).agg(
        F.struct(F.count(F.lit(1)), F.sum(row), F.sum(F.xxhash64(nulls).cast("decimal(20,0)"))).alias(name)
    )


def _inside(key: str, parts: list[int | None], shift: int) -> Column:
    """True for keys in the given ranges. Where there are many, neighbours are taken together with what lies between."""
    numbers = sorted(p for p in parts if p is not None)
    step = -(-len(numbers) // MOST_CONDITIONS) or 1
    spans: list[list[int]] = []
    for k in range(0, len(numbers), step):
        first, last = numbers[k], numbers[min(k + step, len(numbers)) - 1]
        if spans and spans[-1][1] == first - 1:
            spans[-1][1] = last
        else:
            spans.append([first, last])
    condition = F.col(key).isNull() if None in parts else F.lit(False)
    for first, last in spans:
        condition = condition | F.col(key).between(first << shift, ((last + 1) << shift) - 1)
    return condition


def differing_ranges(a: DataFrame, b: DataFrame, key: str) -> Column | None:
    """A condition on the bigint column `key` that all rows meet in which `a` and `b` differ; None if they are equal.

    Tables are equal if they hold the same rows equally often, in any order. They must have the same
    columns, of types that can be hashed. Rows without a key are a range of their own. At most some
    thousands of checksums reach the driver.
    """
    ends = [t.agg(F.min(key), F.max(key)).first() for t in (a, b)]
    keys = [v for row in ends for v in row if v is not None]
    shift = max(0, (max(keys) - min(keys)).bit_length() - RANGE_BITS) if keys else 0
    inside = F.lit(True)
    while True:
        sums = _sums(a.where(inside), key, shift, "a").withColumnRenamed("part", "other")
        both = sums.join(_sums(b.where(inside), key, shift, "b"), F.col("other").eqNullSafe(F.col("part")), "full_outer")
        differing = both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("part", "other")).collect()
        if not differing:
            return None
        parts = [r[0] for r in differing]
        inside = _inside(key, parts, shift)
        if not shift or len(parts) > MOST_RANGES:
            return inside
        shift = max(0, shift - SPLIT_BITS)


def compare_by_key(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """(key, a, b, fields) for each key on which the tables differ; `a` and `b` are the rows, null if there is none.

    Keys must be unique in each table. `fields` lists the columns that differ, by name, if both have the key.
    """
    inside = differing_ranges(a, b, key)
    names = sorted(c for c in a.columns if c != key)
    sides = [t.where(F.lit(False) if inside is None else inside).select(key, F.struct(*names).alias(n)) for t, n in ((a, "a"), (b, "b"))]
    joined = sides[0].join(sides[1], key, "full_outer")
    fields = F.filter(
        F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in names]), lambda c: c.isNotNull()
    )
    fields = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), fields)
    return joined.select(key, "a", "b", fields.alias("fields")).where("fields IS NULL OR size(fields) > 0")

"""Grouped counts, also kept current from changes, ranked top-k lists and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.operators.sequence import running_total
from velocast.sources import fs


def count_records(df: DataFrame) -> DataFrame:
    """Number of rows (messages, repeats included)."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def count_by(df: DataFrame, dim: str) -> DataFrame:
    """Rows per value of `dim`; a null value is its own group."""
    return df.groupBy(dim).agg(F.count(F.lit(1)).alias("records"))


def grouped_report(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """The total and one count per value of each dimension, in one pass.

    Grouping sets share a single scan and shuffle. `grouping()` tells a null
    group value apart from a dimension that was rolled up. Output columns:
    dimension, value (as text), records.
    """
    sets = [[]] + [[d] for d in dims]
    agg = df.groupingSets(sets, *dims).agg(
        F.count(F.lit(1)).alias("records"), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    dimension = F.lit("total")
    value: Column = F.lit(None).cast("string")
    for d in dims:
        dimension = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")).otherwise(value)
    return agg.select(dimension.alias("dimension"), value.alias("value"), F.col("records").cast("long"))


def update_report(changes: DataFrame, location: str, dims: Sequence[str]) -> None:
    """Bring a stored report of row counts up to date with the changes of new versions, without a recount.

    `changes` is a change feed (`commit_version`, `change_type` and the dimensions, and `rows` if a change
    can stand for several) that starts after the report's last version. The report has one row (version, dimension, value, records) per version and group whose
    count changed: in total, and per value of each dimension. A null value is a group of its own.
    """
    spark = changes.sparkSession
    none = F.lit(None).cast("string")
    groups = [F.struct(F.lit("total").alias("dimension"), none.alias("value"))]
    groups += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    sign = F.when(F.col("change_type").isin("update_preimage", "delete"), -1).otherwise(1)
    amount = sign * F.col("rows") if "rows" in changes.columns else sign
    deltas = (
        changes.select(F.col("commit_version").cast("long").alias("version"), amount.alias("n"), F.inline(F.array(*groups)))
        .groupBy("version", "dimension", "value")
        .agg(F.sum("n").alias("delta"))
        .where("delta != 0")
        .withColumn("group", F.concat_ws(":", "dimension", "value"))
    )
    counted = running_total(deltas, "group", ["version"], "delta")
    if fs.has_data_files(spark, location):
        last = latest_report(spark, location).select(F.concat_ws(":", "dimension", "value").alias("group"), F.col("records").alias("_old"))
        counted = counted.join(last, "group", "left")
    else:
        counted = counted.withColumn("_old", F.lit(0))
    records = F.coalesce("_old", F.lit(0)) + F.col("before") + F.col("delta")
    counted.select("version", "dimension", "value", records.cast("long").alias("records")).write.mode("append").parquet(location)


def latest_report(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """(dimension, value, records) of a stored report, as of a version if one is given; empty groups included."""
    rows = spark.read.parquet(location)
    if version is not None:
        rows = rows.where(F.col("version") <= version)
    return rows.groupBy("dimension", "value").agg(F.max_by("records", "version").alias("records"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by `order`, numbered from 1.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one
    merge of at most k rows per partition, so no full sort happens; the
    numbering window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def approx_quantiles(
    df: DataFrame, col: str, qs: Sequence[float], out_col: str, accuracy: int = 10_000
) -> DataFrame:
    """One row per q: a value from the data near rank q*n, and n exactly.

    `percentile_approx` keeps a mergeable sketch per partition, so the work is
    one partial aggregation and one merge. Relative rank error is 1/accuracy.
    """
    vals = df.where(F.col(col).isNotNull())
    agg = vals.agg(
        F.percentile_approx(col, list(qs), accuracy).alias("_p"), F.count(F.lit(1)).alias("n")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(F.posexplode(qarr).alias("_i", "q"), "_p", "n").select(
        "q", F.get(F.col("_p"), F.col("_i")).alias(out_col), F.col("n").cast("long")
    )

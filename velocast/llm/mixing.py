"""Mix sources to target weights that change over the training run.

Every source has a weight at the start and at the end of training, with a straight
line between. The integral of that line is the source's share of all words; no
source is repeated more than `most` times, and what it can't give is shared among
the others by weight. Within a source, documents stand in a fixed random order.
Inverting the source's cumulative demand turns the number of words before a document
into the time at which the document is due, and sorting by time gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.sequence import running_total

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(size: str) -> Column:
    """Where a document stands in the fixed random order of its source."""
    return F.struct(F.xxhash64("doc_id", size).alias("at"), F.col("doc_id").alias("doc_id"), F.col(size).alias("size"))


def source_targets(sizes: DataFrame, first: Column, last: Column, most: float) -> DataFrame:
    """(source, source_size, first, last, target) from (source, source_size), one row per source.

    `first` and `last` are the weights at both ends, as expressions of `source` and
    `rank`, its place by code point from 0, null last.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    s = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    s = s.select("source", "source_size", first.cast("double").alias("first"), last.cast("double").alias("last"))
    s = s.withColumn("weight", (F.col("first") + F.col("last")) / 2).withColumn("full", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in the order of limit over weight.
    order = everything.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    s = s.withColumn("given", F.coalesce(F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    s = s.withColumn("rest", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    s = s.withColumn("rate", (F.sum("source_size").over(everything) - F.col("given")) / F.col("rest"))
    s = s.withColumn("limited", F.col("full") <= F.col("rate") * F.col("weight"))
    common = F.max(F.when(~F.col("limited"), F.struct(-F.col("full") / F.col("weight"), F.col("rate"))))
    s = s.withColumn("common", common.over(everything).getField("rate"))
    target = F.when(F.col("limited"), F.col("full")).otherwise(F.col("common") * F.col("weight"))
    return s.select("source", "source_size", "first", "last", target.alias("target"))


def due(part: Column) -> Column:
    """When the given part of a source's demand is reached, from 0 to 1."""
    a, b = F.col("first"), F.col("last")
    return F.when(a == b, part).otherwise((F.sqrt(a * a + (b - a) * (a + b) * part) - a) / (b - a))


def plan_mix(docs: DataFrame, first: Column, last: Column, most: float = 3.0) -> DataFrame:
    """How often the mix takes each document, and when first.

    One row per distinct (doc_id, source, size) of `docs` (doc_id, source, text), with
    the number of such `rows`, source_size, target, before, copies and position.
    The words taken from a source differ from its target by less than its
    largest document. Null texts have size 0, and a source without words takes
    nothing.
    """
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
    sized = sized.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    sized = sized.withColumn("words", F.col("size") * F.col("rows")).withColumn("at", F.xxhash64("doc_id", "size"))
    placed = running_total(sized, "source", ["at", "doc_id", "size"], "words").checkpoint()
    sizes = placed.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, first, last, most).withColumnRenamed("source", "of")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    more = F.col("before") + F.col("words") / 2 < (times - F.floor(times)) * F.col("source_size")
    part = F.when(F.col("target") > 0, F.least(F.lit(1.0), F.col("before") / F.col("target"))).otherwise(0.0)
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(
        "doc_id", "source", "size", "rows", "before", "source_size", "first", "last", "target",
        (F.floor(times) + more.cast("long")).alias("copies"),
        due(part).alias("position"),
    )


def taken_texts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of `docs` that the mix takes at least once, with their size in `_words`; no text is moved for it.

    Within a source, the documents taken stand before all others, so the last one of each source is all there is to know.
    """
    ends = plan.where("copies > 0").groupBy(F.col("source").alias("_of")).agg(F.max(place("size")).alias("_end"))
    taken = F.col("source").eqNullSafe(F.col("_of")) & (place("_words") <= F.col("_end"))
    # One row per source.
    return docs.withColumn("_words", word_count(F.col("text"))).join(F.broadcast(ends), taken).drop("_of", "_end")


def mix(docs: DataFrame, first: Column, last: Column, most: float = 3.0) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with the columns of `docs`."""
    plan = plan_mix(docs, first, last, most).where("copies > 0")
    part = (F.col("copy") * F.col("source_size") + F.col("before")) / F.col("target")
    turns = plan.select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    turns = turns.select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        due(F.least(F.lit(1.0), part)).alias("_due"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    mixed = taken_texts(docs, plan).join(turns, same & (F.col("_words") == F.col("_size")))
    return mixed.orderBy("_due", F.xxhash64("doc_id")).select(*[F.col(f"`{c}`") for c in docs.columns])

"""Joins of keys with very many rows."""

from pyspark.sql import functions as F

from velocast.operators.joins import join_spread


def test_pairs_of_one_key_are_dealt_over_many_tasks(spark):
    rows = spark.range(300).select(F.when(F.col("id") < 280, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    others = spark.range(300, 340).select(F.when(F.col("id") < 330, 1).otherwise(F.col("id") - 50).alias("k"), F.col("id").alias("b"))
    joined = join_spread(rows, others, ["k"], most=100)
    assert sorted(joined.collect()) == sorted(rows.join(others, "k").collect())
    assert joined.where("k = 1").select(F.spark_partition_id()).distinct().count() > 1

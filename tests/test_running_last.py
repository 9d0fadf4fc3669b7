"""Last values of a group that is spread over several partitions, against a plain loop."""

import random

from pyspark.sql import functions as F

from velocast.operators.sequence import running_last


def test_values_carry_over_from_earlier_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), n, rng.choice([None, None, "x", "y", "z"])) for n in range(300)]
    want, last = {}, {}
    for group, n, value in rows:
        want[n] = (last.get(group), value or last.get(group))
        last[group] = value or last.get(group)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        frame = spark.createDataFrame(rows, "g long, n long, v string")
        assert frame.repartitionByRange("g", "n").where("g = 1").select(F.spark_partition_id()).distinct().count() > 1
        got = running_last(frame, ["g"], "n", {"v": F.col("v")}).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r["n"]: (r["before_v"], r["upto_v"]) for r in got} == want and len(got) == len(rows)

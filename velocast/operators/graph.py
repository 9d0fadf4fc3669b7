"""Connected components over a bipartite graph of ids and shared keys.

Ids are linked when they share a key (for example a normalised serial number).
Each round an id learns the smallest label among the ids it shares a key with,
passes it on to the id its own label names, and then takes over the label of
its label. Long chains therefore halve with every round, and the number of
rounds grows with the logarithm of the longest chain. Every step is an
aggregation or an equi-join, which partial aggregation and adaptive skew-join
splitting keep balanced even when one key is shared by a large share of ids.
Labels are checkpointed every round to the session's checkpoint folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.session import checkpoint_root


def connected_components(edges: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """(node, group_id, group_size) for every node that shares a key with another node.

    `group_id` is the smallest node of its component. Keys held by a single
    node cannot link anything and are dropped before the rounds start.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(node).alias("_id"), F.col(key).alias("_key")).dropna().distinct()
    linking = e.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    e = e.join(linking, "_key").checkpoint()

    labels = e.select("_id").distinct().withColumn("_label", F.col("_id"))
    while True:
        at_key = e.join(labels, "_id").groupBy("_key").agg(F.min("_label").alias("_seen"))
        seen = e.join(at_key, "_key").groupBy("_id").agg(F.min("_seen").alias("_seen")).join(labels, "_id")
        # The smaller label goes to the id itself and to the id that its present label names.
        told = seen.select(F.explode(F.array("_id", "_label")).alias("_id"), "_seen")
        told = told.groupBy("_id").agg(F.min("_seen").alias("_told")).join(labels, "_id")
        told = told.select("_id", F.least("_label", "_told").alias("_next"), F.col("_label").alias("_old")).checkpoint()
        if told.where("_next < _old").isEmpty():
            break
        ahead = told.select(F.col("_id").alias("_next"), F.col("_next").alias("_label"))
        labels = told.join(ahead, "_next").select("_id", "_label").checkpoint()

    labels = told.select(F.col("_id").alias(node), F.col("_next").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").where("group_size >= 2").select(node, "group_id", "group_size")

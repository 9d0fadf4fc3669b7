"""From raw documents to token files: quality rules, near-duplicates, benchmark passages, source mix, token ids.

Each stage is a function (spark, docs, base_dir) -> DataFrame. `run` writes every stage's
result as Parquet and hands it to the next, so a failed run can be looked into stage by stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.decontamination import benchmark_overlap
from velocast.llm.mixing import mix
from velocast.llm.near_duplicates import near_duplicates
from velocast.llm.quality_rules import judge_quality
from velocast.llm.queries import source_weights, stored_tokens
from velocast.session import scratch_dir
from velocast.sources.tables import read_table


def with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """`docs` with a `key` of the given columns; unlike a doc_id, it is never null and never stands for two texts."""
    return docs.withColumn("key", F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))]))


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed = with_key(docs, "doc_id", "text", "lang")
    labels = keyed.select("doc_id", "key").join(read_table(spark, base_dir, "labels"), "doc_id")
    verdicts = judge_quality(keyed.withColumn("doc_id", F.col("key")), labels.select(F.col("key").alias("doc_id"), "quality"))
    kept = verdicts.where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id, null last."""
    keyed = with_key(docs, "doc_id", "text")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    kept = keyed.select("doc_id", "key").join(groups, "key").groupBy("component_id").agg(first).select("first.key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    keyed = with_key(docs, "doc_id", "text")
    overlap = benchmark_overlap(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    contaminated = overlap.where("contaminated").select(F.col("doc_id").alias("key"))
    return keyed.join(contaminated, "key", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as the sources' weights ask."""
    return mix(docs, *source_weights())


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Index of the token files, which keep the order of the stored `docs`."""
    name = F.col("_metadata.file_name")
    # Part numbers have five digits, and more from 100,000 on.
    part = F.regexp_extract(name, r"part-(\d+)", 1).try_cast("long")
    return stored_tokens(docs, [part, name, F.col("_metadata.row_index")])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark passages", decontaminate),
    ("source mix", mix_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token index."""
    root = scratch_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs

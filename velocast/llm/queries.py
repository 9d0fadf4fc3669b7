"""Named jobs over stored tables: each is a function (spark, base_dir) -> DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.decontamination import benchmark_overlap
from velocast.llm.fill_in_middle import fill_in_middle, original_text
from velocast.llm.mixing import mix, plan_mix, word_count
from velocast.llm.near_duplicates import near_duplicates
from velocast.llm.packing import pack_documents, packed_pieces
from velocast.llm.page_text import extract_pages
from velocast.llm.private_data import find_private_data
from velocast.llm.quality_model import score_quality
from velocast.llm.quality_rules import judge_quality
from velocast.llm.resampling import resample
from velocast.llm.token_store import token_index, write_tokens
from velocast.llm.url_rules import judge_urls
from velocast.session import scratch_dir
from velocast.sources.tables import read_table

# (host, path, verdict)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be used, by the site rules above."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, base_dir, "pages"), rules)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    return judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by the trained classifier."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def source_weights() -> tuple[Column, Column]:
    """Weights 1, 2, 3 and again by source; heavy sources come late in training, light ones early."""
    weight = F.col("rank") % 3 + 1
    tilt = (weight - 2) / 2
    return weight * (1 - tilt), weight * (1 + tilt)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of the training mix come from every document, and when the document is due first.

    The mix is stored in training order, and the words are counted in what was stored.
    """
    docs, path = read_table(spark, base_dir, "documents"), scratch_dir(spark, "mix")
    mix(docs, *source_weights()).write.parquet(path, compression="zstd")
    taken = spark.read.parquet(path).groupBy(
        F.col("doc_id").alias("_doc"), F.col("source").cast("string").alias("_source"), word_count(F.col("text")).alias("_size")
    ).agg(F.count(F.lit(1)).alias("times"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    plan = plan_mix(docs, *source_weights()).join(taken, same, "left")
    each = plan.select("*", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
    # Equal rows are taken equally often.
    words = F.coalesce(F.expr("times div rows"), F.lit(0)) * F.col("size")
    return each.select("doc_id", "size", "source_size", "target", words.alias("taken"), "position")


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON text, from `folder` or the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, written to a new store and read back."""
    return stored_tokens(read_table(spark, base_dir, "documents"))


def stored_tokens(docs: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    path = scratch_dir(docs.sparkSession, "token-store")
    write_tokens(docs, tokenizer_text(), path, order=order)
    return token_index(docs.sparkSession, path)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, base_dir, "pages"))


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_private_data(read_table(spark, base_dir, "documents"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarter of the documents drawn by their likeness to the benchmark's language."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def rearranged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with checksums of the new text and of the one restored from it."""
    cut = fill_in_middle(read_table(spark, base_dir, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    sums = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *sums)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sequence holds each piece of every document, read back from the packed files."""
    path = scratch_dir(spark, "packed")
    pack_documents(read_table(spark, base_dir, "documents"), tokenizer_text(name="byte_bpe_50k.json"), path)
    pieces = packed_pieces(spark, path)
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

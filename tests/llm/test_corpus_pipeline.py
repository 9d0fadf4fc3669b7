"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_token_files_keep_the_training_order(spark, tmp_root):
    rows = [(7 * i % 40, f"text number {i} " * (i % 5 + 1), "en", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    corpus_pipeline.mix_sources(spark, docs, "").write.parquet(tmp_root)
    mixed = spark.read.parquet(tmp_root)
    expect = [r["doc_id"] for r in mixed.orderBy("_metadata.file_name", "_metadata.row_index").select("doc_id").collect()]
    index = corpus_pipeline.token_ids(spark, mixed, "")
    assert [r["doc_id"] for r in index.orderBy("start").collect()] == expect != sorted(expect)


def test_stages_tell_rows_apart_without_their_doc_id(spark, tmp_root):
    """Made-up rows: null doc_ids, one doc_id with two texts, and a row that is there twice."""
    words = [" ".join(f"{name}{i}" for i in range(12)) for name in ("red", "green", "blue", "grey", "pink")]
    leak = "what is the answer to the question of life and everything else"
    rows = [(None, words[0]), (None, leak), (None, "short"), (1, words[1]), (2, words[1]), (2, words[2]), (3, words[3]), (3, words[3]), (4, leak), (4, words[4])]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_root}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")

    def after(stage):
        out = stage(spark, docs, tmp_root)
        assert out.columns == docs.columns
        return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)

    assert after(corpus_pipeline.quality_rules) == sorted((r for r in rows if r[1] != "short"), key=str)
    assert after(corpus_pipeline.decontaminate) == sorted((r for r in rows if r[1] != leak), key=str)
    once = [(None, words[0]), (None, "short"), (1, words[1]), (2, words[2]), (3, words[3]), (4, leak), (4, words[4])]
    assert after(corpus_pipeline.near_dedup) == sorted(once, key=str)

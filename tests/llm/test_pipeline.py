"""The corpus pipeline on a small folder of tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    clean = [(i, " ".join(f"word{i}x{k}" for k in range(40)), "en") for i in range(20)]
    passage = " ".join(f"shared{k}" for k in range(60))
    secret = "one question that the benchmark asks about rivers and towns in summer"
    rows = [*clean, (30, clean[3][1], "en"), (31, "12 34", "en"), (32, None, None), (33, "", "de"), (34, f"some words {secret} more words", "en"), (35, f"{passage} {clean[0][1].replace('x', 'y')}", "en"), (36, f"{clean[1][1].replace('x', 'z')} {passage}", "en")]
    spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, secret)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {*range(20), 35, 36}
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns


def test_language_stage_drops_unknown_languages_only(spark):
    words = [f"{a}{b}{c}" for a in ("th", "wor", "re", "com") for b in ("e", "king", "ad", "ing") for c in ("", "s", "er", "ly")]
    known = [(i, " ".join(words[(i * 7 + k * k) % len(words)] for k in range(2000)), "en") for i in range(200)]
    docs = spark.createDataFrame([*known, (900, "日本語の文章は別の言語です。" * 5, None), (901, "the words", None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(200), 901}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 202


def test_line_breaks_stay_where_passages_are_cut(spark):
    passage = " ".join(f"shared{k}" for k in range(20))
    docs = spark.createDataFrame([(1, passage, 0), (2, f"First\n\nline\t{passage}\nlast  line", 0)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text for r in corpus_pipeline.distinct_passages(spark, docs, "").collect()}[2] == "First\n\nline\tlast  line"

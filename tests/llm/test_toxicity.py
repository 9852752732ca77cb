"""Toxicity learned from more than ten thousand rows."""

import random

from pyspark.sql import functions as F

from rentlake.llm.toxicity import learn_toxicity, toxicity


def test_rare_words_keep_their_weight_in_large_tables(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(" ".join(rnd.choices(words, k=8)), 0) for _ in range(21_000)]
    for i in range(60):  # invented: each of these words marks a text as toxic, in five rows only
        rows += [(" ".join([*rnd.choices(words, k=7), f"vile{chr(97 + i // 26)}{chr(97 + i % 26)}"]), 1) for _ in range(5)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    score = toxicity(learn_toxicity(docs))
    assert docs.where("toxic = 1").select((score("text") >= 0.5).cast("int").alias("found")).agg(F.avg("found")).first()[0] > 0.9

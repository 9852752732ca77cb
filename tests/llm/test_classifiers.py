"""Language and toxicity models: accuracy on rows held out of training, and odd texts."""

import random

from pyspark.sql import functions as F

from rentlake.llm.languages import identify_languages, learn_languages
from rentlake.llm.toxicity import learn_toxicity, toxicity


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held", F.col("doc_id") % 4 == 0)
    identify = identify_languages(learn_languages(docs.where("not held")))
    found = docs.where("held").select((F.col("lang") == identify("text")["lang_pred"]).cast("int").alias("right")).agg(F.avg("right")).first()[0]
    assert found > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("é",), ("x" * 100_000,), ("日本",)], "text string").select(identify("text").alias("r")).select("r.*").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False]
    assert all(0 <= r.score <= 1 for r in odd)
    nothing = identify_languages(learn_languages(docs.limit(0)))
    assert docs.limit(3).select(nothing("text")["lang_pred"].alias("l")).distinct().collect() == [("und",)]


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1200):  # invented: two words mark a text as toxic
        text = rnd.choices(words, k=rnd.randrange(5, 80))
        if i % 6 == 0:
            text.insert(rnd.randrange(len(text)), rnd.choice(["Nasty!", "vile"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    docs = spark.createDataFrame([*rows, (-1, None, 1), (-2, "w1", None)], "id long, text string, toxic int")
    score = toxicity(learn_toxicity(docs.where("id % 4 <> 0")))
    held = docs.where("id % 4 = 0").select("toxic", (score("text") >= 0.5).cast("int").alias("found")).collect()
    assert sum(r.toxic == r.found for r in held) > 0.97 * len(held)
    odd = [r[0] for r in spark.createDataFrame([(None,), ("",), ("w1 " * 50_000,)], "text string").select(score("text")).collect()]
    assert all(0 <= x < 0.5 for x in odd)
    assert docs.limit(2).select(toxicity(learn_toxicity(docs.limit(0)))("text").alias("s")).agg(F.max("s")).first()[0] < 0.01

"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the one before
it kept; ``folder`` holds the tables, of which the stages read the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import contamination, languages, near_duplicates, packing, substrings
from rentlake.sources.catalog import new_location, read_table

#: Benchmark items shorter than this don't make a document go.
LEAST_BYTES = 20


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text resembles none of the languages that the labelled ones teach; without labels all stay."""
    model = languages.learn_languages(docs)
    if not model:
        return docs
    identify = languages.identify_languages(languages.with_unknown(model))
    return docs.where(identify("text")["lang_pred"] != languages.UNKNOWN)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document holds out of the text; one with nothing left goes."""
    found = substrings.remove_repeated_passages(docs, keep_spacing=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    found = found.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark.

    Items of a word or two stand in many texts that never saw the benchmark, and don't count.
    """
    passages = contamination.benchmark_passages(read_table(spark, folder, "benchmark").where(F.octet_length("text") >= LEAST_BYTES))
    return docs.where(F.size(passages("text")) == 0)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("passages", distinct_passages),
    ("benchmark", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        location = new_location(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs

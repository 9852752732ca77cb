"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import contamination, languages, licenses, near_duplicates, packing, pages, quality, substrings, toxicity, vectors
from rentlake.sources.catalog import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of earlier documents, and a digest of the rest."""
    out = substrings.remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share at least 80 % of their 4-word shingles, directly or through others."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, shingle=4, percent=80).drop("text_hash", "first_of_group")


def held_out(column: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id; nothing is learned from these."""
    return F.coalesce(F.crc32(F.encode(F.col(column).cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The most likely language of each document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents")
    identify = languages.identify_languages(languages.learn_languages(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found")).select("doc_id", "held_out", "found.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page without menus, adverts, forms and comments."""
    return pages.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = toxicity.training_labels(read_table(spark, folder, "labels").where(~held_out()))
    score = toxicity.toxicity(toxicity.learn_toxicity(docs.join(F.broadcast(labels), "doc_id")))  # at most MAX_ROWS labels
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which vectors have a cosine of at least 0.9 with others, and the groups that they form."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the edits of the passage."""
    passages = contamination.benchmark_passages(read_table(spark, folder, "benchmark"))
    return read_table(spark, folder, "documents").select("doc_id", F.explode(passages("text")).alias("found")).select("doc_id", "found.*")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a license notice, and which."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document, and whether it and its source pass the rules."""
    return quality.judge_documents(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("source")

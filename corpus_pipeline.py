"""From raw documents to model input: filter, de-duplicate, clean and tokenize.

Each stage takes (spark, docs, folder), works on all that the stage before it
kept, and returns documents with the same columns; the last returns piece ids.
Between stages the documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontaminate, jobs, language, personal_data, similar_text
from tidemart.llm.tables import limit_batches, stored

LEAST_LANGUAGE_SCORE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a language that the corpus names."""
    limit_batches(spark)
    return language.identified(docs, language.train(docs), LEAST_LANGUAGE_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each near-duplicate class, keep one row: that with the smallest id, rows without an id last.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    classes = similar_text.classes(keyed.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0")
    members = classes.select(F.col("doc_id").alias("_row"), "class_id").join(keyed.select("_row", "doc_id"), "_row")
    members = stored(members, "similar-rows")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = members.groupBy("class_id").agg(F.min(order)["_row"].alias("_row"))
    dropped = stored(members.join(kept, "_row", "left_anti").select("_row"), "dropped-rows")
    return keyed.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that largely repeat benchmark items."""
    items = jobs.table(spark, folder, "benchmark")
    rows = docs.select(F.struct("*").alias("doc_id"), "text")  # whole rows, as ids can be missing or repeated
    return decontaminate.contamination(rows, items).where("not contaminated").select("doc_id.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return personal_data.masked(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("similar", keep_one_of_similar),
    ("contamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

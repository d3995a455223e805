"""One runnable job per corpus operator: ``job(spark, source_folder) -> DataFrame``.

A source folder holds ``documents.parquet``, ``pages.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``. Tokenizer files are read from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    decontaminate,
    language,
    personal_data,
    pieces,
    ranked_search,
    repeated_text,
    secret_scan,
    similar_text,
    similar_vectors,
    token_files,
    vector_search,
    warc,
)
from tidemart.llm.tables import limit_batches
from tidemart.session import new_run_dir

END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the digest of the text they decode to."""
    return encoded_documents(table(spark, folder, "documents"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_pieces, piece_ids and the SHA-256 of the decoded text."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return pieces.round_trip(docs, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", F.sha2("text", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~language.held_out()))
    return language.predict(docs, model).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as compressed files and list what they hold."""
    files = new_run_dir(spark, "token-files")
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write(table(spark, folder, "documents"), tokenizer, files)
    return token_files.read(spark, files, END_ID)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    archives = new_run_dir(spark, "archives")
    warc.write(table(spark, folder, "pages"), archives)
    records = warc.read(spark, archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: known formats and random-looking strings."""
    return secret_scan.report(table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: known formats and identifiers found by context."""
    return personal_data.report(table(spark, folder, "documents"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of one label."""
    return similar_vectors.duplicates(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that occurred before."""
    return repeated_text.without_repeats(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_text.classes(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors.where("vec_id % 50 = 0"), vectors)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that score best on the terms of each benchmark item."""
    return ranked_search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each function takes (spark, docs, folder) and returns a DataFrame,
which is written before the next step reads it. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language, near_duplicates, packing, secret_scan
from skyledger.llm.tokens import tokenizer_file
from skyledger.llm.workers import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have no letter or fit none of the languages that the labels name."""
    return language.drop_rejected(docs, language.train_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, tokens and keys, also encoded ones, by a mark; every document stays."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode all documents and pack their ids into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

"""The operators applied to the standard tables, with production settings.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet`` whole.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    alignment,
    bpe,
    fingerprint,
    language,
    language_model,
    near_duplicates,
    packing,
    secret_scan,
    sharding,
    token_files,
    url_filter,
    vector_search,
)
from skyledger.llm.tokens import tokenizer_file
from skyledger.session import work_path

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id in decimal, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _read(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(4) == 2, F.lit(False)))
    model = language.train_language_model(docs.where("not held_out"))
    return language.identify_language(docs, model, keep=("doc_id", "held_out"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how alike an edited copy and the next document are."""
    return fingerprint.compare_with_next(_read(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, read back: where each one's ids start, their number and checksum."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(_read(spark, folder, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four in five of their four-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), width=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.match_rules(_read(spark, folder, "pages"), rules)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file())


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by BPE ranks and decoded again, as digests."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))

    def digests(ids: list[int], decoded: bytes) -> tuple[int, str, str]:
        return len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(decoded).hexdigest()

    return bpe.encode(
        _read(spark, folder, "documents"), ranks, each=digests,
        fields="n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts and a digest of those in plain sight, and the spans of all."""
    found = secret_scan.scan(_read(spark, folder, "documents"))
    plain = F.filter("secrets", lambda s: ~s["hidden"])

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(spans(plain), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def document_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model learned from four of five folds."""
    docs = _read(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold(5) == 1, F.lit(False)))
    return language_model.score_documents(docs, F.col("held_out"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of equal numbers of rows that all have the corpus's mixture of
    sources: shard and slot of each, with the size and checksum of its text. More shards would deal all
    rows anew, so ``grown_shard`` is null."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, 24, keys=("doc_id", "size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document; the groups as a digest."""
    return alignment.align_documents(
        _read(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), groups=lambda groups: F.sha2(groups, 256)
    ).withColumnRenamed("groups", "groups_sha256")

"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (
    bit_sliced,
    byte_pairs,
    centroids,
    decontamination,
    importance,
    pieces,
    ranked_search,
    repeated_passages,
    secret_scan,
    similar_documents,
    site_boilerplate,
    token_ledger,
)
from paylens.session import fresh_dir
from paylens.sources.store import TableStore


#: Characters of a text that come in before the whole text does.
OPENING = 1000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn because they read like the good labelled ones, with their weights."""
    return importance.sampled_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passages, and a digest of the rest."""
    kept = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secrets_by_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its credentials; a source's documents of one language count as a repository."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, repository=F.concat_ws("/", "source", "lang"))
    return secret_scan.secret_report(found)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for each one whose id is divisible by 20."""
    vectors = bit_sliced.quantise(_table(spark, folder, "embeddings"))
    return bit_sliced.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def sentencepiece_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SentencePiece ids and whether they decode to the same text."""
    return pieces.token_rows(_table(spark, folder, "documents"), pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its shingles and the group of similar documents it is in."""
    return similar_documents.similar_groups(_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items, and which ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.contamination_report(decontamination.benchmark_matches(docs, _table(spark, folder, "benchmark")))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, after three batches.

    First the documents come in with their openings only, then the repeated ones go, and at last
    all come in whole, which revises the long ones and brings the repeated ones back.
    """
    docs = _table(spark, folder, "documents")
    ledger = token_ledger.TokenLedger(TableStore(spark, fresh_dir(spark, "token-ledger")))
    count = token_ledger.byte_pair_counter(tokenizer_file("byte_bpe_50k.tiktoken"))
    # rows without an id can't be revised, so they only come in whole
    openings = docs.where(F.col("doc_id").isNotNull()).withColumn("text", F.substring("text", 1, OPENING))
    ledger.apply("1-openings", openings, "byte_bpe_50k", count)
    ledger.apply("2-repeats", token_ledger.repeated_documents(docs), "byte_bpe_50k", count)
    ledger.apply("3-whole", docs, "byte_bpe_50k", count)
    return ledger.totals()


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that recur across sites; a document's source is its site."""
    return site_boilerplate.remove_boilerplate(_table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster of eight after ten rounds, with its distance and the clusters' inertia."""
    return centroids.cluster(centroids.quantise(_table(spark, folder, "embeddings")))


def byte_pair_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its byte-level BPE ids, and digests of the ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_pairs.round_trips(_table(spark, folder, "documents"), ranks)

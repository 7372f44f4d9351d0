"""Turn a table of raw documents into training data, one stage after the other.

Each stage takes `(spark, docs, tables)`, where `tables` is the folder of the input tables,
and returns the documents it keeps with the columns they came with; the last one returns
their tokens. A stage writes its result before it returns, so that whoever reads it starts
from files, and Python gets no more text at once than a stage works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import decontamination, importance, pieces, similar_documents, site_boilerplate
from paylens.llm.queries import tokenizer_file
from paylens.llm.storage import store

#: Text that is handed to Python at once; no stage works on larger blocks.
BATCH_BYTES = 2 << 20


def _written(result: DataFrame) -> DataFrame:
    return store(result, "pipeline", BATCH_BYTES)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that don't read like those labelled good."""
    return _written(importance.resample(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that recur across sources, and documents that consist of nothing else."""
    cleaned = site_boilerplate.remove_boilerplate(docs)
    left = cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return _written(left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that are similar, directly or through others, keep the one with the smallest id."""
    return _written(similar_documents.remove_similar(docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return _written(decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document's SentencePiece ids, checked to decode to its text."""
    return _written(pieces.token_rows(docs, pieces.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, tables)
    return docs

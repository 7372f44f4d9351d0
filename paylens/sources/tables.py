"""Parquet extracts read with their fixed schemas.

An extract folder holds one Parquet table per name (`<root>/<name>.parquet`). Reads pass
the fixed schema, so a file whose column types differ fails instead of being coerced,
and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas


def literal_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows built inside the JVM, so no Python worker reads it."""
    if not rows:
        return empty_table(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields, strict=True)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with `schema`, planned without any data source."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Scan one stored table; with `schema`, its columns must be there and are put in that order."""
    stored = spark.read.parquet(table_path(root, name))
    if schema is None:
        return stored
    missing = [c for c in schemas.column_names(schema) if c not in stored.columns]
    if missing:
        raise ValueError(f"{table_path(root, name)} has no column {', '.join(missing)}")
    if any(stored.schema[f.name].dataType != f.dataType for f in schema.fields):
        stored = spark.read.schema(schema).parquet(table_path(root, name))  # fails where a file's values don't fit
    return stored.select(*schemas.column_names(schema))


def read_stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_stores", schemas.STORES)


def read_devices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_devices", schemas.DEVICES)


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staging_transactions", schemas.TRANSACTIONS)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "transaction_batches", schemas.BATCHES)


def read_store_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_revisions", schemas.STORE_REVISIONS)


@dataclass(frozen=True)
class Extracts:
    """The three operational extracts a fact table is built from."""

    transactions: DataFrame
    devices: DataFrame
    stores: DataFrame


def read_extracts(spark: SparkSession, root: str) -> Extracts:
    return Extracts(
        transactions=read_transactions(spark, root),
        devices=read_devices(spark, root),
        stores=read_stores(spark, root),
    )

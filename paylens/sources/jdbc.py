"""Parallel extract of operational tables over JDBC, the daily job's first step.

A table is read as `num_partitions` range slices of its numeric key, so executors pull
slices concurrently instead of one connection streaming the whole table. Spark adds
`OR key IS NULL` to the first slice, so rows with a NULL key are kept. Timestamps
without a zone load as TIMESTAMP_NTZ. The extract is written as a new staging snapshot;
a failed read leaves the previous snapshot current.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from paylens import schemas
from paylens.sources.store import TableStore

# Operational table name for each staging table.
SOURCE_TABLES = {"staging_devices": "devices", "staging_stores": "stores", "staging_transactions": "transactions"}


def bounds_options(table: str, key: str) -> dict[str, str]:
    """Options of the load that finds the least and greatest key."""
    return {"query": f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"}


def table_options(table: str, key: str, bounds: tuple[int, int] | None, num_partitions: int) -> dict[str, str]:
    """Options of the load of all rows, in slices of the key where the table has one."""
    if bounds is None:
        return {"dbtable": table}
    low, high = bounds
    sliced = {"partitionColumn": key, "lowerBound": low, "upperBound": high + 1, "numPartitions": num_partitions}
    return {"dbtable": table} | {name: str(value) for name, value in sliced.items()}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """All rows and columns of `table`, read in parallel slices of `key`."""

    def load(options: dict[str, str]) -> DataFrame:
        common = {"url": url, "preferTimestampNTZ": "true", **(properties or {})}
        return spark.read.format("jdbc").options(**common, **options).load()

    low, high = load(bounds_options(table, key)).first()
    bounds = None if low is None else (int(low), int(high))
    return load(table_options(table, key, bounds, num_partitions or spark.sparkContext.defaultParallelism))


def extract_sources(
    spark: SparkSession,
    url: str,
    store: TableStore,
    version: str,
    tables: Iterable[str] = tuple(SOURCE_TABLES),
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Extract each operational table into a new staging snapshot with its fixed schema."""
    out = {}
    for staging in tables:
        schema = schemas.EXTRACT_SCHEMAS[staging]
        df = read_jdbc_table(spark, url, SOURCE_TABLES[staging], properties=properties)
        typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        out[staging] = store.write(typed, staging, version)
    return out

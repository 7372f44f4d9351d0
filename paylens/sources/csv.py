"""Comma-separated extracts: a lossless parallel export and a strict, positional load.

Export: one folder per table, one part file per task, each with a header line. Fields
holding commas, quotes or line breaks are quoted with doubled quotes; leading and
trailing spaces are kept; NULL is an empty field and an empty string is `""`;
timestamps keep their microseconds. A new export replaces the previous one for readers once
all of it is written; nothing is deleted.

Load: the fixed schema binds fields by position (the header line is skipped, not matched by
name, so names may repeat), and any malformed value fails the whole load. Fields are read as
text and converted here, which takes the files that other systems deliver too: month-first or
ISO times, with either kind of line end. The reader keeps `""` as an empty string and an empty field as NULL by giving `nullValue` a marker
that never occurs in text. `multiLine` lets quoted fields span lines; it stops a single
file from being split across tasks, so parallelism comes from the number of part files.

Spark checks a value only when a query reads its column, so a load is validated by
writing every column of it (see `stage_csv`), never by counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.functions.columns import parse_typed
from paylens.sources.store import TableStore
from paylens.sources.tables import Extracts

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_EXPORTS = "exports"
_NULL_MARKER = "\u0000null\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write `df` as CSV text with headers: the newest export in the folder `path`. Returns its own folder."""
    folder = TableStore(df.sparkSession, path).new_attempt(_EXPORTS, "v=0")
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(folder)
    return folder


def load_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read CSV text with the fixed `schema`, binding fields by position; strict.

    `path` holds CSV files, or exports (`export_csv`), of which the newest complete one is read.
    """
    exported = TableStore(spark, path).path_of(_EXPORTS, "v=0")
    texts = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = spark.read.schema(texts).options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    last = schema.fields[-1]
    if isinstance(last.dataType, T.StringType):
        rows = reader.csv(exported or path)
    else:  # keeps CRLF inside quoted fields; of one at a line's end only the CR can be left, in the last field
        rows = reader.option("lineSep", "\n").csv(exported or path)
        rows = rows.withColumn(last.name, F.nullif(F.col(last.name), F.lit("\r")))
    return rows.select(*[parse_typed(f.name, f.dataType).alias(f.name) for f in schema.fields])


def stage_csv(store: TableStore, table: str, version: str, path: str, schema: T.StructType) -> str:
    """Load a CSV folder into a new staging snapshot of `table`.

    Every column is written, so every value is parsed; a malformed value fails the write,
    its attempt is never committed, and the previous snapshot stays the current one.
    """
    return store.write(load_csv(store.spark, path, schema), table, version)


def read_csv_extracts(spark: SparkSession, folder: str) -> Extracts:
    """The three extracts from CSV folders `<folder>/<table>`, with their fixed schemas.

    Values are parsed as a job reads them, so only the columns it uses are checked; stage
    the folders first (`stage_csv`) to check every value before a job runs.
    """
    base = folder.rstrip("/")
    return Extracts(
        transactions=load_csv(spark, f"{base}/staging_transactions", schemas.TRANSACTIONS),
        devices=load_csv(spark, f"{base}/staging_devices", schemas.DEVICES),
        stores=load_csv(spark, f"{base}/staging_stores", schemas.STORES),
    )


def stage_csv_extracts(store: TableStore, folder: str, version: str) -> Extracts:
    """Load the three extracts from CSV folders `<folder>/<table>` into staging, all or none.

    Every value is checked. If one is malformed the load fails, and `staged_extracts` goes on
    giving the previous load.
    """
    for table, schema in schemas.EXTRACT_SCHEMAS.items():
        stage_csv(store, table, version, f"{folder.rstrip('/')}/{table}", schema)
    return staged_extracts(store)


def staged_extracts(store: TableStore) -> Extracts:
    """The extracts of the last load that is complete."""
    loads = [{v for v, _ in store.versions(table)} for table in schemas.EXTRACT_SCHEMAS]
    complete = set.intersection(*loads)
    if not complete:
        raise ValueError(f"{store.root} holds no complete load")
    stores, devices, transactions = (store.read_version(t, max(complete), s) for t, s in schemas.EXTRACT_SCHEMAS.items())
    return Extracts(transactions=transactions, devices=devices, stores=stores)

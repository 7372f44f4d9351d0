"""Export the source tables to CSV and check that reading them back loses nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.session import fresh_dir
from paylens.sources.csv import export_csv, load_csv
from paylens.sources.tables import read_table

EXPORTED_TABLES = ("staging_stores", "staging_devices", "staging_transactions")


def export_tables(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """One CSV folder per extract under `out_root`; returns the folder of each table."""
    out = {}
    for name in EXPORTED_TABLES:
        df = read_table(spark, root, name, schemas.EXTRACT_SCHEMAS[name])
        out[name] = export_csv(df, f"{out_root.rstrip('/')}/{name}")
    return out


def round_trip_counts(spark: SparkSession, root: str, folders: dict[str, str]) -> DataFrame:
    """table_name, rows_written (rows in the source) and rows_read (rows read back).

    Every value is parsed and goes into a checksum; a table that reads back with other
    values fails the query.
    """
    parts = []
    for name, folder in folders.items():
        schema = schemas.EXTRACT_SCHEMAS[name]
        nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in schemas.column_names(schema)])
        row = F.xxhash64(nulls, *schemas.column_names(schema)).cast("decimal(38,0)")
        source = read_table(spark, root, name, schema).select(F.lit(1).alias("_w"), F.lit(0).alias("_r"), row.alias("_sum"))
        back = load_csv(spark, folder, schema).select(F.lit(0).alias("_w"), F.lit(1).alias("_r"), (-row).alias("_sum"))
        counts = source.unionByName(back).agg(
            F.sum("_w").cast("long").alias("rows_written"), F.sum("_r").cast("long").alias("rows_read"), F.sum("_sum").alias("_sum")
        )
        differs = F.raise_error(F.lit(f"{name} reads back with other values than were exported")).cast("long")
        read = F.when(F.coalesce("_sum", F.lit(0)) == 0, F.col("rows_read")).otherwise(differs)
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows_written", read.alias("rows_read")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_to_csv_query(spark: SparkSession, root: str) -> DataFrame:
    folders = export_tables(spark, root, fresh_dir(spark, "csv_export"))
    return round_trip_counts(spark, root, folders)


# Reference SQL (DuckDB): every exported table reads back with all of its rows.
EXTRACT_TO_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written, count(*) AS rows_read FROM {name}"
    for name in EXPORTED_TABLES
)

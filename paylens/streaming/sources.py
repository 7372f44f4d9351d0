"""Streams of extract files.

A folder receives Parquet files; `pathGlobFilter` picks one table's files, the fixed
schema is enforced (a stream never infers), and `maxFilesPerTrigger` bounds a
micro-batch. Progress (which files were read) lives in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paylens.sources.tables import table_path


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, schema: T.StructType, **kw) -> DataFrame:
    """The files of `<root>/<table>.parquet` as a stream, be it one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return file_stream(spark, table_path(root, table), schema, **kw)
    return file_stream(spark, root, schema, glob=f"{table}.parquet", **kw)

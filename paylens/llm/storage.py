"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paylens.llm.words import BLOCK_BYTES
from paylens.session import fresh_dir, setting


def store(frame: DataFrame, purpose: str, batch_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write a frame as Parquet and read it back.

    What follows then starts from files that outlive any executor, and adaptive execution
    knows their size. What was shuffled for them is removed at once, not when memory is next tidied.
    Python functions get batches of about `batch_bytes`, however long the texts in their rows are.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, purpose)
    with (
        setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"),
        setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes)),
    ):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

"""Stored frames leave no shuffle files behind and hand Python little at a time."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from paylens.llm.storage import store
from paylens.llm.words import BLOCK_BYTES


def test_shuffled_rows_go_once_a_frame_is_stored(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        blocks = disk.getAllBlocks()
        return {name for name in (blocks.apply(i).name() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffled()
    kept = store(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "test")
    end = time.time() + 20
    while (left := shuffled() - before) and time.time() < end:
        time.sleep(0.2)
    assert not left
    assert {r["count"] for r in kept.collect()} == {100}


def test_long_texts_reach_python_in_small_batches(spark):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    batches = store(texts.mapInArrow(measure, "rows long, bytes long"), "batches").collect()
    assert sum(b["rows"] for b in batches) == 9000
    assert max(b["bytes"] for b in batches) < 2 * BLOCK_BYTES

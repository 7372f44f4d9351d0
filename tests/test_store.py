"""How tables are written: without sorting large buckets."""

from pyspark.sql import functions as F

from paylens.sources.store import TableStore


def test_buckets_are_written_without_a_sort(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(1000).withColumn("part", F.col("id") % 9)
    path = store.write_buckets(rows, "rows", "v=1", "part")
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelationCommand" in plan and "Sort" not in plan
    # more buckets than a task keeps open
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(i, i % 9) for i in range(1000)]


def test_settings_return_to_what_they_were(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    TableStore(spark, str(tmp_path)).write_buckets(spark.range(3).withColumn("part", F.lit(1)), "rows", "v=1", "part")
    assert spark.conf.get(name) == before

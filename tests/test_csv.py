"""CSV export and strict load: exact round trips, positional binding and failed loads."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.plans.exports import export_tables, round_trip_counts
from paylens.sources.csv import export_csv, load_csv, stage_csv
from paylens.sources.store import TableStore
from paylens.sources.tables import read_table

ODD_TEXT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("txt", T.StringType()), T.StructField("ts", T.TimestampNTZType())]
)
ODD_ROWS = [
    (1, None, None),
    (2, "", dt.datetime(2024, 1, 1, 1, 2, 3, 456789)),
    (3, " padded ", dt.datetime(1999, 12, 31, 23, 59, 59, 1)),
    (4, 'has "quotes", and commas', None),
    (5, "line one\nline two\r\nline three", None),
    (6, "Zürich 東京 ", None),
    (7, '"', None),
    (8, '""', None),
]


def test_odd_text_round_trips_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, ODD_TEXT)
    path = export_csv(df.repartition(3), f"{scratch}/odd")
    back = load_csv(spark, path, ODD_TEXT)
    assert sorted(back.collect()) == sorted(df.collect())


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_extracts_round_trip_as_multisets(spark, scratch, request, root_name):
    root = request.getfixturevalue(root_name)
    folders = export_tables(spark, root, f"{scratch}/export")
    for name, folder in folders.items():
        schema = schemas.EXTRACT_SCHEMAS[name]
        src = read_table(spark, root, name, schema)
        back = load_csv(spark, folder, schema)
        assert src.exceptAll(back).count() == 0
        assert back.exceptAll(src).count() == 0
        header = open(sorted(glob.glob(f"{folder}/part-*"))[0], encoding="utf-8").readline().strip()
        assert header == ",".join(schema.names)
    counts = {r.table_name: (r.rows_written, r.rows_read) for r in round_trip_counts(spark, root, folders).collect()}
    assert all(w == r for w, r in counts.values()) and set(counts) == set(folders)


def test_fields_bind_by_position_not_header_name(spark, scratch):
    path = f"{scratch}/swapped"
    with open(f"{scratch}/swapped.csv", "w", encoding="utf-8") as f:
        f.write("store_id,type,id\r\n1,2,3\r\n4,5,6")
    import os

    os.makedirs(path)
    os.replace(f"{scratch}/swapped.csv", f"{path}/part-0.csv")
    rows = sorted(load_csv(spark, path, schemas.DEVICES).collect())
    assert [tuple(r) for r in rows] == [(1, 2, 3), (4, 5, 6)]


def test_malformed_value_fails_and_keeps_previous_snapshot(spark, scratch):
    store = TableStore(spark, f"{scratch}/staging")
    good = spark.createDataFrame([(1, 1, 10), (2, 2, 20)], schemas.DEVICES)
    good_path = export_csv(good, f"{scratch}/good")
    stage_csv(store, "staging_devices", "v=1", good_path, schemas.DEVICES)
    bad_dir = f"{scratch}/bad"
    import os

    os.makedirs(bad_dir)
    with open(f"{bad_dir}/part-0.csv", "w", encoding="utf-8") as f:
        # A deliberately malformed row, made up for the test.
        f.write("id,type,store_id\n3,abc,30\n")
    with pytest.raises(Exception, match="abc"):
        stage_csv(store, "staging_devices", "v=2", bad_dir, schemas.DEVICES)
    assert sorted(tuple(r) for r in store.read("staging_devices", schemas.DEVICES).collect()) == [(1, 1, 10), (2, 2, 20)]


def test_jdbc_loads_name_either_a_query_or_a_table():
    from paylens.sources.jdbc import bounds_options, table_options

    assert set(bounds_options("stores", "id")) == {"query"}
    assert table_options("stores", "id", None, 4) == {"dbtable": "stores"}
    sliced = table_options("stores", "id", (3, 90), 4)
    assert sliced == {"dbtable": "stores", "partitionColumn": "id", "lowerBound": "3", "upperBound": "91", "numPartitions": "4"}


def test_a_changed_value_in_an_export_is_reported(spark, sf0001, scratch):
    folders = export_tables(spark, sf0001, f"{scratch}/csv")
    assert all(r["rows_written"] == r["rows_read"] > 0 for r in round_trip_counts(spark, sf0001, folders).collect())
    devices = read_table(spark, sf0001, "staging_devices", schemas.DEVICES)
    changed = devices.withColumn("type", F.when(F.col("id") == 2, 8).otherwise(F.col("type")))
    folders["staging_devices"] = export_csv(changed, f"{scratch}/changed")
    with pytest.raises(Exception, match="staging_devices reads back with other values"):
        round_trip_counts(spark, sf0001, folders).collect()


def test_a_table_without_a_column_is_refused(spark, sf0001, scratch):
    read_table(spark, sf0001, "staging_devices").drop("type").write.parquet(f"{scratch}/staging_devices.parquet")
    with pytest.raises(ValueError, match="has no column type"):
        read_table(spark, scratch, "staging_devices", schemas.DEVICES)


def test_full_refresh_from_csv_equals_full_refresh_from_parquet(spark, sf0001, scratch):
    from paylens.jobs.full_refresh import full_refresh
    from paylens.sources.csv import read_csv_extracts
    from paylens.sources.tables import read_extracts

    export_tables(spark, sf0001, f"{scratch}/csv")
    from_csv = full_refresh(spark, read_csv_extracts(spark, f"{scratch}/csv"), f"{scratch}/a")
    from_parquet = full_refresh(spark, read_extracts(spark, sf0001), f"{scratch}/b")
    for table in ("transactions", "top_10_stores", "avg_transaction_amount", "avg_time_to_5_transactions"):
        a = spark.read.parquet(from_csv.latest_version(table)[1])
        b = spark.read.parquet(from_parquet.latest_version(table)[1])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_extract_to_csv_matches_its_reference_sql(spark, sf001):
    from oracle import assert_same

    from paylens.plans.exports import EXTRACT_TO_CSV_SQL, extract_to_csv_query

    assert_same(extract_to_csv_query(spark, sf001), sf001, EXTRACT_TO_CSV_SQL)


def test_a_second_export_replaces_the_first(spark, scratch):
    for rows in ([(1, 1, 10)], [(2, 2, 20), (3, 3, 30)]):
        export_csv(spark.createDataFrame(rows, schemas.DEVICES), f"{scratch}/devices")
        assert sorted(tuple(r) for r in load_csv(spark, f"{scratch}/devices", schemas.DEVICES).collect()) == rows


def test_files_of_other_systems_load(spark, scratch):
    # made-up lines: repeated header names, CRLF, month-first and ISO times, empty text beside NULL
    import os

    os.makedirs(f"{scratch}/in")
    lines = ['id,name,name,city,country,created_at,type,owner', '1,"A ""b"", c",,"",Peru,3/24/2023 4:52:21,Hotel,7']
    lines += ['2, x ,"two\r\nlines\nhere",é,,2023-03-26 02:30:00.25,,', '3,,,,,12/01/2023 23:00:00,,']
    with open(f"{scratch}/in/stores.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    found = [tuple(r) for r in load_csv(spark, f"{scratch}/in", schemas.STORES).orderBy("id").collect()]
    assert found == [
        (1, 'A "b", c', None, "", "Peru", dt.datetime(2023, 3, 24, 4, 52, 21), "Hotel", 7),
        (2, " x ", "two\r\nlines\nhere", "é", None, dt.datetime(2023, 3, 26, 2, 30, 0, 250000), None, None),
        (3, None, None, None, None, dt.datetime(2023, 12, 1, 23), None, None),
    ]


@pytest.mark.parametrize("value", ["24/13/2023 4:52:21", "soon", '""'])
def test_a_load_with_a_malformed_value_keeps_all_previous_tables(spark, sf0001, scratch, value):
    from paylens.sources.csv import stage_csv_extracts, staged_extracts

    store = TableStore(spark, f"{scratch}/staging")
    export_tables(spark, sf0001, f"{scratch}/first")
    before = stage_csv_extracts(store, f"{scratch}/first", "v=1").devices.count()
    export_tables(spark, sf0001, f"{scratch}/second")
    export_csv(spark.createDataFrame([(1, 1, 1)], schemas.DEVICES), f"{scratch}/second/staging_devices")
    import os

    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/stores.csv", "w", encoding="utf-8") as f:
        f.write("id,name,address,city,country,created_at,type,owner\n1,a,b,c,d," + value + ",e,1\n")  # a deliberately malformed time
    with pytest.raises(Exception, match="not of type"):
        stage_csv(store, "staging_stores", "v=2", f"{scratch}/bad", schemas.STORES)
    stage_csv(store, "staging_devices", "v=2", f"{scratch}/second/staging_devices", schemas.DEVICES)
    assert staged_extracts(store).devices.count() == before > 1

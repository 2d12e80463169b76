"""Serial ids, insert-if-absent and primary keys against brute-force versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlane.operators.constraints import assign_serial_ids, check_primary_key, insert_if_absent

ORDER = ["labeled_at", "partition", "offset"]


def _verdict_rows():
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    # A hot timestamp: most rows share one labeled_at, told apart by partition and offset.
    for i in range(400):
        rows.append((base, i % 3, i))
    for i in range(60):
        rows.append((base + dt.timedelta(seconds=i * 37), 5, 1000 + i))
    for i in range(7):
        rows.append((None, 1, 2000 + i))
    return rows


def test_serial_ids_follow_the_order_under_a_hot_timestamp(spark):
    df = spark.createDataFrame(_verdict_rows(), "labeled_at timestamp, partition int, offset long")
    got = {(r.partition, r.offset): r.id for r in assign_serial_ids(df, ORDER, 41).collect()}
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    want = {(r.partition, r.offset): r.id for r in df.withColumn("id", F.row_number().over(w) + 41).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(42, 42 + df.count()))


def test_serial_ids_of_nothing(spark):
    df = spark.createDataFrame([], "labeled_at timestamp, partition int, offset long")
    assert assign_serial_ids(df, ORDER, 5).count() == 0


def test_insert_if_absent_keeps_stored_rows_and_first_incoming(spark):
    stored = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    incoming = spark.createDataFrame(
        [("a", 9, 1), ("b", 3, 2), ("b", 4, 1), (None, 7, 1), ("c", 5, 1)], "k string, v int, pos int"
    )
    out = {(r.k, r.v) for r in insert_if_absent(stored, incoming, ["k"], ["pos"]).collect()}
    assert out == {("b", 4), ("c", 5)}


def test_primary_key_reports_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,), (3,), (3,)], "id int")
    out = {(r.key_value, r.occurrences) for r in check_primary_key(df, "id", "t").collect()}
    assert out == {("2", 2), (None, 1), ("3", 3)}

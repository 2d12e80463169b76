"""Tables whose layout lets a job read or write only the part it needs."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.config import PUSHED_KEYS, tune
from fraudlane.operators.constraints import without_stored, without_stored_few
from fraudlane.plans.analytics import filter_transactions
from fraudlane.sources.sinks import KEY_INDEX, read_clustered, write_clustered
from fraudlane.sources.tables import LEDGER_SCHEMA, read_table
from fraudlane.streaming import jobs as S
from fraudlane.streaming.upserts import read_upserted, upsert


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _largest(rows):
    return rows.groupBy("bucket", "id").agg(F.max("value").alias("value"))


def test_upserts_touch_only_their_buckets_and_can_be_repeated(spark, tmp_path):
    folder, schema = str(tmp_path), T.StructType.fromDDL("id string, value int")

    def write(rows, batch):
        upsert(spark.createDataFrame(rows, schema), folder, "id", _largest, batch, buckets=8)

    write([(f"k{i}", i) for i in range(100)], -1)
    write([("k1", 500), ("k1", 400), ("new", 7)], 0)
    want = {f"k{i}": i for i in range(100)} | {"k1": 500, "new": 7}
    for _ in range(2):
        assert dict(_rows(read_upserted(spark, folder, schema))) == want
        write([("k1", 500), ("k1", 400), ("new", 7)], 0)
    assert 1 <= len(list(tmp_path.glob("rows/batch=0/bucket=*"))) <= 2 < len(list(tmp_path.glob("rows/batch=-1/bucket=*")))
    write([], 1)
    # A batch that stopped before it noted its buckets isn't seen.
    spark.createDataFrame([("k1", 9999)], schema).write.parquet(f"{folder}/rows/batch=2/bucket=0")
    assert dict(_rows(read_upserted(spark, folder, schema))) == want


def test_a_small_batch_skips_row_groups_without_its_ids(spark, sf001, tmp_path):
    tune(spark)
    ledger = read_table(spark, sf001, "tx_ledger").select("tx_id", "amount")
    ledger.repartition(8).write.options(**KEY_INDEX).option("parquet.enable.dictionary", "false").parquet(f"{tmp_path}/ledger")
    stored = spark.read.parquet(f"{tmp_path}/ledger")
    known = [r["tx_id"] for r in ledger.orderBy("tx_id").limit(2).collect()]
    # Ids in the midst of the stored ones, so that only a Bloom filter can rule them out; made up for the test.
    absent = [f"{i:02x}000000-0000-4000-8000-{i:012x}" for i in range(10, 200)]
    for ids in (known + absent, absent, [*known, None], known + [f"{i:08x}-0000-4000-8000-000000000000" for i in range(PUSHED_KEYS)]):
        batch = spark.createDataFrame([(i,) for i in ids], "tx_id string")
        assert _rows(without_stored_few(batch, stored, "tx_id")) == _rows(without_stored(batch, stored, "tx_id"))
    asked = stored.where(F.col("tx_id").isin(absent))
    assert asked.count() == 0
    scan = asked._jdf.queryExecution().executedPlan()
    asked.collect()
    while scan.children().size():
        scan = scan.children().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_ids_of_a_batch_are_sent_to_the_stored_ones_only_if_they_are_few_enough(spark, tmp_path):
    """Made-up ids: some of them come twice, some are null, and half are stored."""
    tune(spark)
    ids = [f"k{i}" for i in range(12 * PUSHED_KEYS)]
    for name, rows in (("batch", [*ids, *ids[::7], None, None]), ("hot", ids[:20] * PUSHED_KEYS), ("stored", [*ids[::2], "other"])):
        spark.createDataFrame([(i,) for i in rows], "tx_id string").coalesce(1).write.parquet(f"{tmp_path}/{name}")
    batch, hot, stored = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("batch", "hot", "stored"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for most, sent in (("10m", 1), ("-1", 0)):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            new = without_stored_few(batch, stored, "tx_id")
            assert _rows(new) == _rows(without_stored(batch, stored, "tx_id"))
            assert new._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == sent
            assert _rows(without_stored_few(batch.distinct(), stored, "tx_id", batch)) == _rows(new.distinct())
            few = without_stored_few(hot, stored, "tx_id")
            assert _rows(few) == _rows(without_stored(hot, stored, "tx_id"))
            assert "k19" in few._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_time_range_reads_only_its_days(spark, sf001, tmp_path):
    ledger = read_table(spark, sf001, "tx_ledger")
    write_clustered(ledger, str(tmp_path))
    for start, end in (("2025-09-08", "2025-09-10"), (datetime.datetime(2025, 9, 8, 13), None), (None, "2025-09-03 07:30:00"), (None, None)):
        found = read_clustered(spark, str(tmp_path), LEDGER_SCHEMA, start, end)
        assert _rows(found) == _rows(filter_transactions(ledger, time_range=(start, end)))
    plan = read_clustered(spark, str(tmp_path), LEDGER_SCHEMA, "2025-09-08", "2025-09-10")._jdf.queryExecution().executedPlan().toString()
    assert "tx_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_minute_sketches_merge_into_hours(spark, sf001, tmp_path):
    requests = read_table(spark, sf001, "api_requests").where("duration_s IS NOT NULL")
    S.stream_latency_quantile_approx(spark, sf001, out_dir=str(tmp_path))
    schema = T.StructType.fromDDL("instance string, window_end timestamp, sketch binary")
    sketches = S.latest_updates(spark, f"{tmp_path}/rows", schema, ["instance", "window_end"])
    durations: dict = {}
    for r in requests.select("instance", (F.date_trunc("hour", "ts") + F.expr("INTERVAL 1 HOUR")).alias("end"), "duration_s").collect():
        durations.setdefault((r["instance"], r["end"]), []).append(r["duration_s"])
    found = S.latency_over(sketches, "1 hour").collect()
    assert {(r["instance"], r["window_end"]) for r in found} == durations.keys()
    for r in found:
        there = durations[r["instance"], r["window_end"]]
        n, slack = len(there), max(1, 0.01 * len(there))
        low, high = sum(d < r["value"] for d in there) + 1, sum(d <= r["value"] for d in there)
        assert r["count"] == n and low - slack <= -(-n * 95 // 100) <= high + slack

"""Streams against plain walks over the same rows, in one batch, in several, and across restarts."""

import datetime
import json
import shutil

import pytest
from pyspark.sql import functions as F

from fraudlane.operators import messages as M
from fraudlane.plans import monitoring as MO
from fraudlane.sources.tables import MESSAGE_SCHEMA, read_table
from fraudlane.streaming import jobs as S


def _in_parts(spark, root, folder, name, parts=3):
    """The table under ``folder`` in several files that arrive one after the other in broker order."""
    rows = read_table(spark, root, name)
    cuts = [c.timestamp() for (c,) in rows.selectExpr(f"explode(percentile_approx(broker_ts, array({', '.join(str(i / parts) for i in range(1, parts))})))").collect()]
    for low, high in zip([0, *cuts], [*cuts, 1e11], strict=True):
        at = F.unix_micros("broker_ts") / 1e6
        rows.where((at > low) & (at <= high)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_late_and_repeated_messages_are_dropped_in_broker_order(spark, sf001, tmp_path):
    rows = M.valid_transactions(read_table(spark, sf001, "tx_messages")).select("broker_ts", "partition", "offset", "tx_id", "timestamp").collect()
    want, latest = {}, None
    for r in sorted(rows, key=lambda r: r[:3]):
        if latest is None or r["timestamp"] >= latest - datetime.timedelta(minutes=10):
            want.setdefault(r["tx_id"], (r["partition"], r["offset"]))
        latest = max(latest or r["timestamp"], r["timestamp"])
    assert 0 < len(want) < len({r["tx_id"] for r in rows})
    several = _in_parts(spark, sf001, tmp_path, "tx_messages")
    for root, files in ((sf001, None), (several, 1)):
        out = str(tmp_path / f"out{files}")
        for _ in range(2):  # the second run finds nothing new
            got = S.stream_dedup_transactions(spark, root, out_dir=out, max_files_per_trigger=files).collect()
            assert len(got) == len(want) and {r["tx_id"]: (r["partition"], r["offset"]) for r in got} == want


def _message(offset, body):
    at = datetime.datetime(2025, 9, 1, 12)
    return (0, offset, "t", at, None, json.dumps(body).encode())


def test_parked_verdict_is_stored_once_its_transaction_lands(spark, sf001, tmp_path):
    """Verdicts and the transaction are made up for the test."""
    early, never = "0a1b2c3d-0000-4000-8000-000000000001", "0a1b2c3d-0000-4000-8000-000000000002"
    root, out = tmp_path / "root", str(tmp_path / "out")
    root.mkdir()
    for name in ("tx_ledger", "verdicts"):
        shutil.copy(f"{sf001}/{name}.parquet", root / f"{name}.parquet")
    verdicts = [_message(i, {"tx_id": t, "labeled_by": "ana", "labeled_at": "2025-09-01T10:00:00Z", "is_fraud": True}) for i, t in enumerate((early, never))]
    spark.createDataFrame(verdicts, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/verdict_feed.parquet")
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{root}/tx_messages.parquet")
    assert S.ingest_verdict_stream(spark, str(root), out).count() == 0
    body = {"tx_id": early, "client_id": "C0000000001", "amount": 5.0, "currency": "EUR", "timestamp": "2025-09-01T09:00:00Z"}
    spark.createDataFrame([_message(0, body)], MESSAGE_SCHEMA).write.mode("append").parquet(f"{root}/tx_messages.parquet")
    for _ in range(2):
        assert [r["tx_id"] for r in S.ingest_verdict_stream(spark, str(root), out).collect()] == [early]
    orphans = spark.read.parquet(f"{out}/orphans").groupBy("tx_id").count().collect()
    assert {r["tx_id"]: r["count"] for r in orphans} == {early: 1, never: 1}


@pytest.mark.parametrize("files", [None, 1])
def test_landed_archive_holds_every_message_once(spark, sf001, tmp_path, files):
    root = sf001
    if files:
        root = _in_parts(spark, sf001, tmp_path / "in", "tx_messages")
        _in_parts(spark, sf001, tmp_path / "in", "verdict_feed")
    out = str(tmp_path / "out")
    names = ("tx_messages", "verdict_feed")
    for _ in range(2):
        report = S.land_topics_stream(spark, root, out, files)
        assert report.agg(F.sum("messages")).first()[0] == sum(read_table(spark, sf001, n).count() for n in names)
    for n in names:
        archived = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out}/archive/{n}")
        assert archived.drop("batch").exceptAll(read_table(spark, sf001, n)).count() == 0


def test_metric_series_leave_out_rows_that_come_too_late(spark, sf001, tmp_path):
    """One batch or several give the series of the batch jobs; late requests, made up for the test, don't count."""
    series = [MO.score_average_series(spark, sf001), MO.latency_quantile_series(spark, sf001, 15), MO.consumer_lag_series(spark, sf001)]
    want = {tuple(r[:3]): r["value"] for df in series for r in df.collect()}
    root = tmp_path / "in"
    for name in ("tx_ledger", "api_requests", "consumer_offsets"):
        (root / f"{name}.parquet").mkdir(parents=True)
        shutil.copy(f"{sf001}/{name}.parquet", root / f"{name}.parquet" / "0.parquet")
    first = read_table(spark, sf001, "api_requests").orderBy("ts").limit(5)
    late = first.withColumns({"request_id": F.concat(F.lit("late"), "request_id"), "duration_s": F.lit(99.0)})
    late.coalesce(1).write.mode("append").parquet(f"{root}/api_requests.parquet")
    for source, files in ((sf001, None), (str(root), None), (str(root), 1)):
        for _ in range(2):
            found = S.monitor_metrics_stream(spark, source, out_dir=f"{tmp_path}/{source == sf001}{files}", max_files_per_trigger=files).collect()
            assert len(found) == len(want) and {tuple(r[:3]): r["value"] for r in found} == pytest.approx(want)


@pytest.mark.parametrize("job", [S.score_transaction_stream, S.stream_decision_counts])
def test_scored_messages_are_read_from_files_in_splits(job, spark, sf001, tmp_path, monkeypatch):
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray())
    before, write, during = held(), S.write_batch, []

    def watched(*args, **options):
        write(*args, **options)
        during.append(held() - before)

    monkeypatch.setattr(S, "write_batch", watched)
    assert job(spark, sf001, out_dir=str(tmp_path)).count() > 0
    assert len(during) > 1 and not any(during)  # messages held in memory lie there in as few parts as there are cores

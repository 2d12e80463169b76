"""Payload edge cases, reruns into one folder, and streams that keep their last windows."""

import os

import pytest
from pyspark.sql import functions as F

from fraudlane.operators import messages as M
from fraudlane.plans import ledger as L
from fraudlane.plans import monitoring
from fraudlane.sources.tables import read_or_empty, read_table
from fraudlane.streaming import jobs as S

TX = "0a1b2c3d-0000-4000-8000-0123456789ab"
# Invented payloads: (text, parsed, amount as written)
PAYLOADS = [
    ('{"device": {"amount": 5}, "amount": 99.50}', True, "99.50"),
    ('{"amount": 99.50, "device": {"amount": 5}}', True, "99.50"),
    ('{"note": "\\"amount\\": 7", "amount": 1.10}\n', True, "1.10"),
    ('{"amount": 1} and more', False, None),
    ('{"amount": 1}, {"amount": 2}', False, None),
    ("{'amount': 1}", False, None),
    ("[1]", False, None),
    ("5", False, None),
]


def test_payload_is_one_object_and_amount_is_top_level(spark):
    rows = spark.createDataFrame([(i, p[0].encode()) for i, p in enumerate(PAYLOADS)], "offset bigint, value binary")
    got = {r["offset"]: (r["parsed"], r["amount_text"]) for r in M.decode_messages(rows).select("offset", "parsed", "amount_text").collect()}
    assert got == {i: p[1:] for i, p in enumerate(PAYLOADS)}


def test_uuid_with_a_newline_is_refused(spark):
    rows = spark.createDataFrame([(1, f'{{"tx_id": "{TX}"}}'.encode()), (2, f'{{"tx_id": "{TX}\\n"}}'.encode())], "offset bigint, value binary")
    got = M.conform_types(M.decode_messages(rows)).select("offset", "bad_tx_id").collect()
    assert {r["offset"]: r["bad_tx_id"] for r in got} == {1: False, 2: True}


def test_second_run_sends_no_alert_twice(spark, sf001, tmp_path):
    out = str(tmp_path / "alerts")
    first = L.publish_operator_alerts(spark, sf001, out)
    assert first.count() > 0
    assert L.publish_operator_alerts(spark, sf001, out).count() == 0
    assert L.ledger_replay_idempotence(spark, sf001).count() == 0


def test_profiles_insert_absent_clients_once(spark, sf001):
    stored = read_table(spark, sf001, "client_profiles")
    one = stored.limit(1).withColumn("client_id", F.lit("C9999999999"))
    late = one.withColumns({"created_at": F.lit("2030-01-01").cast("timestamp"), "account_age_days": F.lit(1)})
    early = one.withColumns({"created_at": F.lit("2020-01-01").cast("timestamp"), "account_age_days": F.lit(2)})
    got = L.load_customer_profiles(spark, sf001, stored.unionByName(late).unionByName(early)).collect()
    assert [(r["client_id"], r["account_age_days"]) for r in got] == [("C9999999999", 2)]


def test_metric_stream_keeps_the_last_windows(spark, sf001):
    got = S.monitor_metrics_stream(spark, sf001).groupBy("metric").count().collect()
    want = {
        "fraud_score_average": monitoring.score_average_series(spark, sf001).count(),
        "kafka_consumer_group_lag": monitoring.consumer_lag_series(spark, sf001).count(),
    }
    counts = {r["metric"]: r["count"] for r in got}
    assert {k: counts.get(k) for k in want} == want


def test_only_a_missing_folder_reads_as_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    os.makedirs(tmp_path / "bad")
    (tmp_path / "bad" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "bad"), "a int").count()


def test_alerts_of_an_interrupted_run_are_sent_by_the_next(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path / "alerts")
    with monkeypatch.context() as m:
        m.setattr(L, "alerts_for", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            L.publish_operator_alerts(spark, sf001, out)
    sent = L.publish_operator_alerts(spark, sf001, out)
    assert sent.count() == L.alerts_for(L.replay_rows(spark, sf001)).count() == spark.read.parquet(f"{out}/alerts").count()

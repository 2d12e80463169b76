"""Ledger laws: the replay is idempotent, the stream equals the batch replay,
and a stream restarted from its checkpoint appends no transaction twice."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlane.plans import ledger as L
from fraudlane.sources.tables import read_table
from fraudlane.streaming import jobs as S

COMPARED = ["tx_id", "client_id", "amount", "currency", "country", "merchant_cat", "ip_address", "timestamp", "score", "decision", "is_fraud"]


def rows(df):
    return sorted(tuple(r) for r in df.select(COMPARED).collect())


@pytest.fixture(scope="module")
def replayed(spark, sf001):
    out = tempfile.mkdtemp(prefix="replay-")
    return out, L.replay_topic_to_ledger(spark, sf001, out)


def test_replay_appends_each_new_transaction_once(spark, sf001, replayed):
    _, appended = replayed
    assert appended.count() == appended.select("tx_id").distinct().count() > 0
    stored = read_table(spark, sf001, "tx_ledger")
    assert appended.join(stored, "tx_id", "left_semi").count() == 0
    assert appended.where(F.col("is_fraud") | F.col("created_at").isNull()).count() == 0


def test_replay_rerun_on_updated_ledger_appends_nothing(spark, sf001, replayed):
    _, appended = replayed
    updated = read_table(spark, sf001, "tx_ledger").unionByName(appended)
    assert L.replay_rows(spark, sf001, updated).count() == 0


def test_rejects_are_quarantined_with_reasons(spark, sf001, replayed):
    out, _ = replayed
    q = spark.read.parquet(f"{out}/quarantine")
    validated = L.validate_transactions(spark, sf001, tempfile.mkdtemp(prefix="q-"))
    assert q.count() == validated.where("not valid").count()
    assert q.where(F.size("reasons") == 0).count() == 0


def test_daily_report_adds_up_to_the_appended_rows(spark, sf001, replayed):
    _, appended = replayed
    report = L.daily_decision_report(spark, sf001)
    assert report.agg(F.sum("transactions")).first()[0] == appended.count()


def split_root(spark, source_root: str, parts: int, keep: int) -> str:
    """A table folder where tx_messages is a folder of ``keep`` of ``parts`` files in broker order."""
    root = tempfile.mkdtemp(prefix="landed-")
    for name in os.listdir(source_root):
        if name != "tx_messages.parquet":
            os.symlink(os.path.join(source_root, name), os.path.join(root, name))
    add_parts(source_root, root, parts, range(keep))
    return root


def add_parts(source_root: str, root: str, parts: int, which) -> None:
    table = pq.read_table(os.path.join(source_root, "tx_messages.parquet")).sort_by([("broker_ts", "ascending")])
    folder = os.path.join(root, "tx_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_over_several_batches_equals_batch_replay(spark, sf001):
    root = split_root(spark, sf001, parts=4, keep=4)
    streamed = S.score_transaction_stream(spark, root, tempfile.mkdtemp(prefix="stream-"), max_files_per_trigger=1)
    batch = L.replay_rows(spark, root)
    assert streamed.select("tx_id").distinct().count() == streamed.count()
    assert rows(streamed) == rows(batch)


def test_stream_restart_appends_no_transaction_twice(spark, sf001):
    root = split_root(spark, sf001, parts=4, keep=2)
    out = tempfile.mkdtemp(prefix="stream-restart-")
    first = S.score_transaction_stream(spark, root, out, max_files_per_trigger=1).count()
    again = S.score_transaction_stream(spark, root, out, max_files_per_trigger=1).count()
    assert again == first  # restart with no new files: nothing appended
    add_parts(sf001, root, 4, range(2, 4))
    final = S.score_transaction_stream(spark, root, out, max_files_per_trigger=1)
    assert final.count() == final.select("tx_id").distinct().count()
    assert rows(final) == rows(L.replay_rows(spark, root))
    alerts = spark.read.parquet(f"{out}/topics/alerts")
    assert alerts.count() == alerts.select("tx_id").distinct().count()


def test_second_replay_adds_nothing(spark, sf01):
    out = tempfile.mkdtemp(prefix="replay-check-")
    assert L.ledger_replay_idempotence(spark, sf01, out).count() == 0
    assert spark.read.parquet(f"{out}/ledger").count() > 0  # the first replay did append rows

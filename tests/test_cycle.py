"""The daily cycle: what it stores, what the next one finds, and crashes between its stages."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlane.plans import analytics, cycle, feedback, ledger
from fraudlane.sources.manifest import HOME_SETTING, read_manifest
from fraudlane.sources.tables import read_table

HISTORY = ["client_id", "fraud_history", "risk_score"]


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def current(spark, root, home, name):
    return cycle._table(spark, root, read_manifest(spark, home), name)


@pytest.fixture(scope="module")
def first(spark, sf001, tmp_path_factory):
    home = str(tmp_path_factory.mktemp("home"))
    return home, cycle.run_daily_cycle(spark, sf001, home)


def test_cycle_equals_its_separate_jobs(spark, sf001, first):
    home, histories = first
    new = ledger.replay_rows(spark, sf001).drop("created_at")
    stored = current(spark, sf001, home, "tx_ledger")
    assert rows(stored.drop("created_at"), *new.columns) == rows(new.unionByName(read_table(spark, sf001, "tx_ledger").drop("created_at")), *new.columns)
    ingested = feedback.ingest_verdicts(spark, sf001)
    verdicts = current(spark, sf001, home, "verdicts")
    before = read_table(spark, sf001, "verdicts")
    key = [F.col(c).cast("string") for c in feedback.VERDICT_KEY]
    assert verdicts.count() - before.count() == ingested.count() > 0
    assert {tuple(r) for r in verdicts.select(*key).collect()} == {tuple(r) for r in before.unionByName(ingested).select(*key).collect()}
    assert verdicts.select("id").distinct().count() == verdicts.count()

    clients = {r["tx_id"]: r["client_id"] for r in stored.collect()}
    profiles = {r["client_id"]: r for r in read_table(spark, sf001, "client_profiles").collect()}
    old_ids = {r["id"] for r in before.collect()}
    judged = [clients.get(r["tx_id"]) for r in verdicts.collect() if r["id"] not in old_ids]
    added = [r["client_id"] for r in new.collect()]
    got = {r["client_id"]: (r["new_transactions"], r["new_verdicts"]) for r in histories.collect()}
    assert got == {c: (added.count(c), judged.count(c)) for c in profiles}
    want = cycle.FB.customer_history(read_table(spark, sf001, "client_profiles"), stored, verdicts)
    assert [r[:2] for r in rows(histories, *HISTORY)] == [r[:2] for r in rows(want, *HISTORY)]


def test_second_cycle_appends_nothing(spark, sf001, first):
    home, histories = first
    counts = {name: current(spark, sf001, home, name).count() for name in ("tx_ledger", "verdicts", "client_profiles")}
    again = cycle.run_daily_cycle(spark, sf001, home)
    assert again.where("new_transactions > 0 OR new_verdicts > 0").count() == 0
    assert rows(again, *HISTORY) == rows(histories, *HISTORY)
    assert counts == {name: current(spark, sf001, home, name).count() for name in counts}


def test_other_jobs_read_the_kept_tables(spark, sf001, first):
    home, histories = first
    assert analytics.count_ledger_rows(spark, sf001).first()[0] < current(spark, sf001, home, "tx_ledger").count()
    spark.conf.set(HOME_SETTING, home)
    try:
        assert analytics.count_ledger_rows(spark, sf001).first()[0] == current(spark, sf001, home, "tx_ledger").count()
        assert rows(read_table(spark, sf001, "client_profiles"), *HISTORY) == rows(histories, *HISTORY)
        assert rows(feedback.customer_history(spark, sf001), "client_id", "fraud_history") == rows(histories, "client_id", "fraud_history")
        assert ledger.replay_topic_to_ledger(spark, sf001).count() == 0
    finally:
        spark.conf.unset(HOME_SETTING)


@pytest.mark.parametrize("stage", ["store_verdicts", "refresh_profiles"])
def test_next_cycle_completes_one_that_stopped(spark, sf001, first, tmp_path, monkeypatch, stage):
    """The first half of each topic comes before the crash, the rest after it."""
    root, home = str(tmp_path / "root"), str(tmp_path / "home")
    os.makedirs(root)
    for name in ("tx_ledger", "verdicts", "client_profiles"):
        os.symlink(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet")

    def land(part):
        for name in ("tx_messages", "verdict_feed"):
            os.makedirs(f"{root}/{name}.parquet", exist_ok=True)
            table = pq.read_table(f"{sf001}/{name}.parquet").sort_by("broker_ts")
            half = table.num_rows // 2
            pq.write_table(table.slice(part * half, half + part), f"{root}/{name}.parquet/part-{part}.parquet")

    land(0)
    with monkeypatch.context() as m:
        m.setattr(cycle, stage, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycle.run_daily_cycle(spark, root, home)
    land(1)
    got = cycle.run_daily_cycle(spark, root, home)
    _, histories = first
    assert rows(got, "client_id", "fraud_history", "new_transactions", "new_verdicts") == rows(
        histories, "client_id", "fraud_history", "new_transactions", "new_verdicts")
    assert [r[1] for r in rows(got, "client_id", F.round("risk_score", 9))] == [r[1] for r in rows(histories, "client_id", F.round("risk_score", 9))]
    quarantined = spark.read.parquet(*read_manifest(spark, home).tables["rejected_transactions"])
    assert quarantined.count() == quarantined.select("partition", "offset").distinct().count() == ledger.validate_transactions(spark, sf001).where("NOT valid").count()

"""Case files against plain Python, on made-up transactions."""

import datetime
import random

from pyspark.sql import functions as F

from fraudlane.config import tune
from fraudlane.operators.history import case_files
from fraudlane.sources.tables import LEDGER_SCHEMA, PROFILE_SCHEMA, VERDICT_SCHEMA

START = datetime.datetime(2025, 9, 1)


def _tables(spark):
    """A busy client, one with gaps of days, some without time or client, and ids that come twice; all made up."""
    rng = random.Random(4)
    minutes = [("busy", rng.randrange(0, 400)) for _ in range(150)] + [("slow", rng.randrange(0, 30_000)) for _ in range(40)]
    minutes += [("busy", None)] * 3 + [(None, 5)] * 3 + [("once", 7)]
    rows = [(f"t{i:03}", c, None if m is None else START + datetime.timedelta(minutes=m)) for i, (c, m) in enumerate(minutes)]
    rows += rows[3:150:30]
    tx = spark.createDataFrame(rows, "tx_id string, client_id string, timestamp timestamp").withColumn("score", F.lit(0.5))
    tx = tx.select(*[(F.col(f.name) if f.name in tx.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in LEDGER_SCHEMA])
    verdicts = [(i, r[0], "ann", START, i % 3 == 0) for i, r in enumerate(rows[:190:4])]
    profiles = [("busy", None, 1, 0, "FR", 0.1, START)]
    return rows, tx, spark.createDataFrame(profiles, PROFILE_SCHEMA), spark.createDataFrame(verdicts, VERDICT_SCHEMA)


def test_case_files_of_odd_rows(spark):
    tune(spark)
    rows, tx, profiles, verdicts = _tables(spark)
    judged = {v["tx_id"]: v["is_fraud"] for v in verdicts.collect()}
    waiting = [r for r in rows if r[0] not in judged]
    want = []
    for i, client, _ in waiting:
        past = sorted((t, x) for x, c, t in rows if c == client and c and t)
        recents = [[x for _, x in past[max(0, k - 10) : k]][::-1] for k, (_, x) in enumerate(past) if x == i] or [[]]
        frauds = sum(1 for x, c, _ in rows if c == client and c and judged.get(x))
        want += [(i, client or "", frauds, [(x, judged.get(x)) for x in r]) for r in recents]
    files = case_files(tx.where(~F.col("tx_id").isin([*judged])), tx, profiles, verdicts)
    got = [(r["tx_id"], r["client_id"] or "", r["frauds"], [(x["tx_id"], x["is_fraud"]) for x in r["recent"]]) for r in files.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_case_files_shuffle_the_clients_hours_once(spark):
    """Once for all transactions, and once for what is carried into the hours of the waiting ones."""
    tune(spark)
    _, tx, profiles, verdicts = _tables(spark)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = case_files(tx.where("score > 0.1"), tx, profiles, verdicts)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    shuffles = [x for x in plan.splitlines() if "hashpartitioning(client_id" in x and "_hour" in x and "ReusedExchange" not in x]
    assert len(shuffles) == 2

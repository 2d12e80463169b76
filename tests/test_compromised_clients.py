"""The warning stream against a plain walk over both topics in order of delivery."""

from collections import defaultdict

from fraudlane.operators import messages as M
from fraudlane.sources.tables import read_table
from fraudlane.streaming.compromised import stream_compromised_clients


def _walk(spark, root):
    """Warnings by looking, for every new transaction, at each verdict delivered before it."""
    stored = {r["tx_id"]: r["client_id"] for r in read_table(spark, root, "tx_ledger").collect()}
    arrived = {}
    for r in sorted(M.valid_transactions(read_table(spark, root, "tx_messages")).collect(), key=lambda r: (r["broker_ts"], r["partition"], r["offset"])):
        if r["tx_id"] not in stored:
            arrived.setdefault(r["tx_id"], r)
    given = defaultdict(list)
    for v in M.decode_verdicts(read_table(spark, root, "verdict_feed")).where("valid AND tx_id IS NOT NULL").collect():
        owner = stored.get(v["tx_id"]) or (arrived[v["tx_id"]]["client_id"] if v["tx_id"] in arrived else None)
        since = max(v["broker_ts"], arrived[v["tx_id"]]["broker_ts"]) if v["tx_id"] in arrived else v["broker_ts"]
        given[owner].append((since, v["tx_id"], (v["labeled_at"], v["broker_ts"], v["partition"], v["offset"]), v["is_fraud"]))
    out = set()
    for t in arrived.values():
        held = {}
        for since, tx_id, rank, fraud in given[t["client_id"]]:
            if since < t["broker_ts"]:
                held[tx_id] = max(held.get(tx_id, (rank, fraud)), (rank, fraud))
        if frauds := sum(fraud for _, fraud in held.values()):
            out.add((t["partition"], t["offset"], t["tx_id"], t["client_id"], frauds))
    return out


def test_warnings_do_not_depend_on_batches_or_restarts(spark, sf001, tmp_path):
    want = _walk(spark, sf001)
    assert want and {tuple(r) for r in stream_compromised_clients(spark, sf001, str(tmp_path / "whole")).collect()} == want

    cut = tmp_path / "cut"
    for name, files in (("tx_messages", 4), ("verdict_feed", 3)):
        read_table(spark, sf001, name).repartition(files).write.parquet(str(cut / f"{name}.parquet"))
    for name in ("tx_ledger", "client_profiles"):
        read_table(spark, sf001, name).write.parquet(str(cut / f"{name}.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):
        rows = [tuple(r) for r in stream_compromised_clients(spark, str(cut), out, max_files_per_trigger=1).collect()]
        assert len(rows) == len(want) and set(rows) == want
        assert spark.read.parquet(f"{out}/topics/alerts").count() == len(want)

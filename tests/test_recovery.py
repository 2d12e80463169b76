"""Repair of rejected messages, on payloads made up and damaged for the tests."""

import json
from datetime import datetime, timedelta, timezone

from fraudlane.plans.ledger import recover_quarantined_messages
from fraudlane.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA, PROFILE_SCHEMA

START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def _id(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def _payload(n: int, **fields) -> bytes:
    base = {"tx_id": _id(n), "client_id": "c", "amount": 5.0, "currency": "EUR", "country": "FR", "timestamp": "2025-09-01T08:00:00"}
    return json.dumps(base | fields).encode()


def test_each_rejected_message_has_one_outcome(spark, tmp_path):
    payloads = [
        _payload(1, timestamp="bad"),
        _payload(2, currency="EURO", country="FRA"),
        _payload(2, currency="EURO", country="FRA"),
        _payload(3, ip_address="10.0.0.1,10.0.0.2,10.0.0.3,10.0.0.4,10.0.0.5,10.0.0.6"),
        _payload(4, currency="EURO", amount=None),
        b"{broken",
        _payload(5, timestamp=None),
        _payload(6, currency="EURO"),
        _payload(6),
        _payload(7, currency="euro"),
    ]
    rows = [(0, n, "t", START + timedelta(minutes=n), None, value) for n, value in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "tx_messages.parquet"))
    known = [(_id(5), "c", None, "EUR", None, None, None, START, 0.1, "ACCEPTER", False, START)]
    spark.createDataFrame(known, LEDGER_SCHEMA).write.parquet(str(tmp_path / "tx_ledger.parquet"))
    spark.createDataFrame([], PROFILE_SCHEMA).write.parquet(str(tmp_path / "client_profiles.parquet"))

    out = str(tmp_path / "out")
    got = {r["offset"]: r for r in recover_quarantined_messages(spark, str(tmp_path), out_dir=out).collect()}
    assert {o: r["outcome"] for o, r in got.items()} == {
        0: "stored", 1: "stored", 2: "duplicate", 3: "stored", 4: "rejected", 5: "rejected", 6: "duplicate", 7: "duplicate", 9: "rejected",
    }
    assert (got[1]["currency"], got[1]["country"], got[3]["ip_address"]) == ("EUR", "FR", "10.0.0.1")
    assert got[4]["reasons"] == ["null_amount"] and got[4]["tx_id"] is None and got[9]["reasons"] == ["too_long_currency"]
    stored = spark.read.parquet(f"{out}/ledger")
    assert {(r["tx_id"], r["decision"]) for r in stored.collect()} == {(_id(n), "ACCEPTER") for n in (1, 2, 3)}
    assert stored.where(f"tx_id = '{_id(1)}' AND timestamp = '2025-09-01 00:00:00'").count() == 1

    again = recover_quarantined_messages(spark, str(tmp_path), out_dir=out)
    assert again.where("outcome = 'stored'").count() == 0 and again.count() == len(got)
    assert spark.read.parquet(f"{out}/ledger").count() == 3 and spark.read.parquet(f"{out}/quarantine").count() == 3

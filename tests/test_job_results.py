"""Whole jobs against plain walks over the rows of their tables."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fraudlane.plans import analytics as A
from fraudlane.plans import feedback as FB
from fraudlane.plans import ledger as L
from fraudlane.plans import models as MD
from fraudlane.plans import monitoring as MO
from fraudlane.sources.tables import read_table
from fraudlane.streaming import jobs as S

CUTOFF = dt.datetime(2025, 9, 22)
STORED_FIELDS = ["client_id", "amount", "currency", "country", "merchant_cat", "ip_address"]


def _rows(spark, root, name):
    return read_table(spark, root, name).collect()


@pytest.fixture(scope="module")
def messages(spark, sf001):
    """Every message as validated, with its broker time."""
    arrived = {(r["partition"], r["offset"]): r["broker_ts"] for r in _rows(spark, sf001, "tx_messages")}
    return [(arrived[r["partition"], r["offset"]], r) for r in L.validate_transactions(spark, sf001).collect()]


@pytest.fixture(scope="module")
def valid(messages):
    return [(at, r) for at, r in messages if r["valid"]]


@pytest.fixture(scope="module")
def profiles(spark, sf001):
    return {r["client_id"]: r for r in _rows(spark, sf001, "client_profiles")}


def _current(verdicts):
    """The verdict that counts for each transaction; ``verdicts`` are (place, tx_id, labeled_at, is_fraud)."""
    best = {}
    for place, tx, at, fraud in verdicts:
        if tx is not None:
            best[tx] = max(best.get(tx, ((dt.datetime.min, -1), None)), ((at or dt.datetime.min, place), fraud))
    return {tx: fraud for tx, (_, fraud) in best.items()}


def test_rejected_messages_are_counted_by_day_and_reason(spark, sf001, messages):
    total = Counter(at.date() for at, _ in messages)
    want = Counter((at.date(), reason) for at, r in messages for reason in r["reasons"])
    got = L.quarantine_report(spark, sf001).collect()
    assert {(r["day"], r["reason"]): r["rejected"] for r in got} == want and len(got) == len(want) > 10
    assert all(math.isclose(r["share"], r["rejected"] / total[r["day"]]) for r in got)


def test_lateness_by_broker_day(spark, sf001, valid):
    sent = {}
    for r in L.apply_column_defaults(spark, sf001).collect():
        sent[r["partition"], r["offset"]] = not r["timestamp_defaulted"]
    late = defaultdict(list)
    for at, r in valid:
        if sent[r["partition"], r["offset"]]:
            late[at.date()].append((at - r["timestamp"]).total_seconds())
    got = L.late_arrival_profile(spark, sf001).collect()
    assert {r["day"] for r in got} == set(late)
    for r in got:
        seconds = late[r["day"]]
        assert tuple(r)[1:5] == (len(seconds), *(sum(s > limit for s in seconds) for limit in (600, 3600, 86_400)))
        assert math.isclose(r["max_lateness_s"], max(seconds))


def test_traffic_of_clients_without_a_profile(spark, sf001, valid, profiles):
    clients = defaultdict(list)
    for _, r in valid:
        clients[r["timestamp"].date()].append(r["client_id"])
    want = {}
    for day, ids in clients.items():
        unknown = [c for c in ids if c not in profiles]
        want[day] = (len(ids), len(unknown), len(set(unknown)), len(unknown) / len(ids))
    assert {r["day"]: tuple(r)[1:] for r in L.unknown_client_traffic(spark, sf001).collect()} == want


def test_replayed_transactions_that_differ_from_the_stored_ones(spark, sf001, valid):
    ledger = {r["tx_id"]: r for r in _rows(spark, sf001, "tx_ledger")}
    want = {}
    for _, r in valid:
        kept = ledger.get(r["tx_id"])
        differing = [c for c in STORED_FIELDS if kept is not None and r[c] != kept[c]]
        if differing:
            want[r["partition"], r["offset"]] = (r["tx_id"], differing)
    got = L.replay_conflicts(spark, sf001).collect()
    assert {(r["partition"], r["offset"]): (r["tx_id"], r["differing"]) for r in got} == want and len(got) == len(want) > 0


def test_enriched_messages_hold_every_valid_one_and_its_profile(spark, sf001, valid, profiles, tmp_path):
    def seen(tx, client, amount, limit, known):
        return tx, client, None if amount is None else round(float(amount), 2), None if limit is None else float(limit), known

    want = Counter(seen(r["tx_id"], r["client_id"], r["amount"], profiles[r["client_id"]]["credit_limit"] if r["client_id"] in profiles else None, r["client_id"] in profiles) for _, r in valid)
    got = L.publish_enriched_topic(spark, sf001, str(tmp_path / "batch")).collect()
    sent = [json.loads(bytes(r["value"]).decode()) for r in got]
    assert Counter(seen(*(m[c] for c in ("tx_id", "client_id", "amount", "credit_limit", "customer_known"))) for m in sent) == want
    times = Counter((r["tx_id"], r["timestamp"]) for _, r in valid)
    assert Counter((m["tx_id"], dt.datetime.fromisoformat(m["timestamp"]).replace(tzinfo=None)) for m in sent) == times
    streamed = S.stream_enrich_transactions(spark, sf001, str(tmp_path / "stream")).collect()
    places = {(r["partition"], r["offset"]): r for _, r in valid}
    assert len(streamed) == len(places) and all(r["tx_id"] == places[r["partition"], r["offset"]]["tx_id"] for r in streamed)
    assert all(r["customer_known"] == (r["client_id"] in profiles) for r in streamed)


def test_new_verdicts_are_numbered_in_time_order(spark, sf001):
    fed = [r for r in FB.decode_verdict_feed(spark, sf001).collect() if r["valid"]]
    fed.sort(key=lambda r: (r["labeled_at"] or dt.datetime.min, r["partition"], r["offset"]))
    top = max(r["id"] for r in _rows(spark, sf001, "verdicts"))
    want = {(r["partition"], r["offset"]): top + n for n, r in enumerate(fed, 1)}
    got = FB.assign_verdict_ids(spark, sf001).collect()
    assert {(r["partition"], r["offset"]): r["id"] for r in got} == want and len(got) == len(want)


def test_examples_know_only_the_verdicts_before_the_cutoff(spark, sf001, tmp_path):
    verdicts = [(r["id"], r["tx_id"], r["labeled_at"], r["is_fraud"]) for r in _rows(spark, sf001, "verdicts")]
    now = _current(verdicts)
    then = _current([v for v in verdicts if v[2] is not None and v[2] <= CUTOFF])
    want = {}
    for r in _rows(spark, sf001, "tx_ledger"):
        if r["timestamp"] is not None:
            split, labels = ("train", then) if r["timestamp"] < CUTOFF else ("test", now)
            if r["tx_id"] in labels:
                want[r["tx_id"]] = (split, labels[r["tx_id"]])
    got = MD.build_training_set(spark, sf001, out_dir=str(tmp_path)).collect()
    assert {r["tx_id"]: (r["split"], r["label"]) for r in got} == want and len(got) == len(want)
    assert {p.name for p in tmp_path.glob("split=*")} == {"split=train", "split=test"}


def test_refreshed_examples_take_the_newest_verdict_of_both_tables(spark, sf001, tmp_path):
    kept = _rows(spark, sf001, "verdicts")
    known = {(r["tx_id"], r["labeled_by"], r["labeled_at"], r["is_fraud"]) for r in kept}
    verdicts = [((0, r["id"]), r["tx_id"], r["labeled_at"], r["is_fraud"]) for r in kept]
    for r in FB.decode_verdict_feed(spark, sf001).orderBy("partition", "offset").collect():
        key = (r["tx_id"], r["labeled_by"], r["labeled_at"], r["is_fraud"])
        if r["valid"] and key not in known:
            known.add(key)
            verdicts.append(((1, r["partition"], r["offset"]), r["tx_id"], r["labeled_at"], r["is_fraud"]))
    best = {}
    for place, tx, at, fraud in verdicts:
        if tx is not None and (tx not in best or (at or dt.datetime.min, place) > best[tx][0]):
            best[tx] = ((at or dt.datetime.min, place), fraud)
    want = {
        r["tx_id"]: ("train" if r["timestamp"] < CUTOFF else "test", best[r["tx_id"]][1])
        for r in _rows(spark, sf001, "tx_ledger") if r["timestamp"] is not None and r["tx_id"] in best
    }
    got = MD.refresh_training_examples(spark, sf001, out_dir=str(tmp_path)).collect()
    assert {r["tx_id"]: (r["split"], r["label"]) for r in got} == want and len(got) == len(want)
    assert len(want) > spark.read.parquet(str(tmp_path / "v1")).count()
    features = spark.read.parquet(str(tmp_path / "v2")).drop("label")
    assert features.exceptAll(MD.build_training_set(spark, sf001).select(features.columns)).count() < len(want) / 2


def test_refreshed_profiles_keep_all_else(spark, sf001, tmp_path):
    want = {tuple(r) for r in FB.customer_history(spark, sf001).collect()}
    for _ in range(2):  # a second refresh counts nothing twice
        assert {tuple(r) for r in FB.refresh_customer_history(spark, sf001, str(tmp_path)).collect()} == want
    same = ["client_id", "credit_limit", "account_age_days", "country_declared", "created_at"]
    assert spark.read.parquet(str(tmp_path)).select(same).exceptAll(read_table(spark, sf001, "client_profiles").select(same)).count() == 0


def test_approximate_reports_keep_their_error_bounds(spark, sf01):
    clients, amounts = defaultdict(list), defaultdict(list)
    for r in _rows(spark, sf01, "tx_ledger"):
        amounts[r["currency"], r["merchant_cat"]].append(float(r["amount"]))
        if r["timestamp"] is not None:
            clients[r["timestamp"].date(), r["currency"]].append(r["client_id"])
    days = A.approx_distinct_clients_daily(spark, sf01).collect()
    assert {(r["day"], r["currency"]): r["transactions"] for r in days} == {k: len(v) for k, v in clients.items()}
    for r in days:
        exact = len(set(clients[r["day"], r["currency"]]))
        assert abs(r["clients"] - exact) <= 0.05 * exact
    found = A.approx_amount_quantiles(spark, sf01).collect()
    assert {(r["currency"], r["merchant_cat"]): r["count"] for r in found} == {k: len(v) for k, v in amounts.items()}
    for r in found:
        ordered = sorted(amounts[r["currency"], r["merchant_cat"]])
        for q, value in zip((0.25, 0.5, 0.75, 0.99), tuple(r)[3:], strict=True):
            ranks = [i for i, v in enumerate(ordered, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(q * len(ordered))) for i in ranks) <= max(1, 0.01 * len(ordered))


def test_breaches_are_the_grid_points_beyond_the_limit(spark, sf001):
    grid = MO.sample_on_grid(spark, sf001).where("metric = 'http_request_duration_seconds'").collect()
    for op, limit in ((">", 0.1), ("<", 0.05)):
        want = {tuple(r) for r in grid if "quantile=0.95" in r["series"].split(",") and (r["value"] > limit if op == ">" else r["value"] < limit)}
        got = MO.threshold_breaches(spark, sf001, op=op, threshold=limit).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_decisions_of_closed_windows(spark, sf001, tmp_path):
    rows = [r for r in L.replay_rows(spark, sf001).select("timestamp", "decision").collect() if r["timestamp"] is not None]
    closed = max(r["timestamp"] for r in rows) - dt.timedelta(minutes=10)
    want = Counter()
    for r in rows:
        end = dt.datetime.fromtimestamp((r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() // 900 + 1) * 900, dt.timezone.utc).replace(tzinfo=None)
        if end <= closed:
            want[end, r["decision"]] += 1
    got = S.stream_decision_counts(spark, sf001, out_dir=str(tmp_path)).collect()
    assert {(r["window_end"], r["decision"]): r["transactions"] for r in got} == want and len(got) == len(want)


def test_streams_equal_their_batch_jobs(spark, sf001, tmp_path):
    def same(a, b):
        return a.select(b.columns).exceptAll(b).count() == b.exceptAll(a.select(b.columns)).count() == 0

    assert same(S.stream_metric_samples_ingest(spark, sf001, str(tmp_path / "samples")), MO.normalize_metric_samples(spark, sf001))
    root = str(tmp_path / "models")
    scored = MD.score_with_model(spark, sf001, model_root=root).withColumn("score", F.round("score", 12))
    streamed = S.stream_model_scoring(spark, sf001, model_root=root, out_dir=str(tmp_path / "scores")).withColumn("score", F.round("score", 12))
    assert same(streamed, scored) and scored.count() > 0


def test_a_refitted_model_is_published_only_if_it_ranks_better(spark, sf01, tmp_path):
    for live in ("fraud-lr-v4", "none-such"):
        row = MD.retrain_with_new_verdicts(spark, sf01, live_version=live, new_version=f"after-{live}", model_root=str(tmp_path)).first()
        better = row["live_auc"] is not None and row["candidate_auc"] > row["live_auc"]
        assert row["published"] == better == (tmp_path / f"after-{live}").exists()
        assert row["live_rows"] == row["test_rows"] and (row["live_rows"] > 0) == (live != "none-such")

"""Fraud signals, repairs and views on small rows made up for the tests."""

from pyspark.sql import functions as F

from fraudlane.operators import risk
from fraudlane.plans import risk as jobs
from fraudlane.sources.tables import LEDGER_SCHEMA, PROFILE_SCHEMA, read_table

PROFILES = "client_id string, credit_limit decimal(12,2), account_age_days int, fraud_history int, country_declared string, risk_score double"


def _ledger(spark, rows):
    df = spark.createDataFrame(rows, "tx_id string, client_id string, ip_address string, country string, amount double, score double, decision string, t string")
    return df.withColumns({"timestamp": F.col("t").cast("timestamp"), "amount": F.col("amount").cast("decimal(12,2)"), "currency": F.lit("EUR"), "merchant_cat": F.lit("food")}).drop("t")


def test_refused_scores_and_decisions_are_repaired_once(spark):
    rows = [
        ("ok", "c", None, "FR", 5.0, 0.9, "ACCEPTER", "2025-09-01"),
        ("accent", "c", None, "FR", 5.0, 0.4, "VERIFIER", "2025-09-01"),
        ("nan", "c", None, "NG", 5000.0, float("nan"), "REJETER", "2025-09-01"),
        ("none", "c", None, "FR", 5.0, None, None, "2025-09-01"),
    ]
    profiles = spark.createDataFrame([], PROFILES)
    ledger = _ledger(spark, rows)
    fixed = risk.domain_repairs(ledger, profiles)
    got = {r["tx_id"]: (r["reasons"], r["new_score"], r["new_decision"]) for r in fixed.collect()}
    assert got == {
        "ok": ([], 0.9, "ACCEPTER"), "accent": (["decision"], 0.4, "VÉRIFIER"),
        "nan": (["score"], 0.5, "VÉRIFIER"), "none": (["decision", "score"], 0.0, "ACCEPTER"),
    }
    again = fixed.withColumns({"score": F.col("new_score"), "decision": F.col("new_decision")}).select(ledger.columns)
    assert risk.domain_repairs(again, profiles).where(F.size("reasons") > 0).count() == 0


def test_repaired_ledger_is_stored_whole(spark, sf001, tmp_path):
    repaired = jobs.repair_ledger_domains(spark, sf001, str(tmp_path)).count()
    stored = spark.read.parquet(str(tmp_path / "tx_ledger.parquet"))
    assert repaired > 0 and stored.count() == read_table(spark, sf001, "tx_ledger").count()
    assert risk.domain_repairs(stored, read_table(spark, sf001, "client_profiles")).where(F.size("reasons") > 0).count() == 0


def test_rings_follow_chains_but_not_gateways(spark):
    day, other = "2025-09-01 10:00:00", "2025-09-02 10:00:00"
    seen = [("a", "1.1.1.1 ", day), ("b", "1.1.1.1", day), ("b", "2001:DB8::1", other), ("c", "2001:db8::1", other), ("d", "1.1.1.1", other), ("e", None, day)]
    seen += [(x, "9.9.9.9", day) for x in "adefg"]  # five clients: a gateway when four are allowed
    rows = [(f"t{i}", c, ip, "FR", 1.0, 0.1, "ACCEPTER", t) for i, (c, ip, t) in enumerate(seen)]
    got = {tuple(r) for r in risk.client_rings(_ledger(spark, rows), max_clients=4).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3)}


def test_travel_looks_at_the_previous_transaction_only(spark):
    times = [("t1", "FR", "10:59:59"), ("t2", "NG", "11:00:01"), ("t3", "NG", "11:30:00"), ("t4", "FR", "12:30:00"), ("t5", "US", "12:30:00"), ("t6", None, "12:31:00")]
    rows = [(i, "c", None, country, 1.0, 0.1, "ACCEPTER", f"2025-09-01 {t}") for i, country, t in times]
    got = {(r["tx_id"], r["previous_tx_id"], r["gap_s"]) for r in risk.impossible_travel(_ledger(spark, rows)).collect()}
    assert got == {("t2", "t1", 2.0), ("t5", "t4", 0.0)}


def test_views_answer_by_name_and_empty_tables_are_profiled(spark, sf001):
    profile = {(r["view_name"], r["column_name"]): r for r in jobs.profile_analyst_views(spark, sf001).collect()}
    row = spark.sql("SELECT count(*) AS n, count(DISTINCT client_id) AS d, count_if(country IS NULL) AS z FROM transactions").first()
    assert profile["transactions", "client_id"]["row_count"] == row["n"]
    assert profile["transactions", "client_id"]["distinct_values"] == row["d"]
    assert profile["transactions", "country"]["nulls"] == row["z"]
    empty = risk.column_profile(spark.createDataFrame([], PROFILE_SCHEMA), "none").collect()
    assert [(r["row_count"], r["nulls"], r["distinct_values"]) for r in empty] == [(0, 0, 0)] * len(PROFILE_SCHEMA)


def test_drift_of_an_empty_side_is_null(spark):
    rows = risk.feature_drift(spark.createDataFrame([], LEDGER_SCHEMA), spark.createDataFrame([], PROFILE_SCHEMA), "2025-09-22").collect()
    assert len(rows) == len(risk.DRIFT_FEATURES) and all(r["drift"] is None and r["rows_before"] == 0 for r in rows)


def test_trace_counts_every_valid_message(spark, sf001):
    from fraudlane.operators import messages as M

    trace = jobs.trace_transactions(spark, sf001)
    valid = M.valid_transactions(read_table(spark, sf001, "tx_messages")).count()
    assert trace.agg(F.sum("messages")).first()[0] == valid
    assert trace.where("stored").count() == read_table(spark, sf001, "tx_ledger").count()
    assert trace.where("problem = 'not_stored' AND (stored OR messages = 0)").count() == 0

"""Jobs over the raw transaction topic and the ledger it feeds.

The replay job is the batch twin of the scoring stream: validate every
message, keep the first delivery of each new ``tx_id``, enrich, score with the
rules, decide, and append to the ledger without repeating a stored ``tx_id``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.config import RULES_VERSION, TOPIC_ALERTS, TOPIC_ENRICHED, TOPIC_PREDICTIONS, tune, work_dir
from fraudlane.operators import messages as M
from fraudlane.operators.constraints import earliest_per_key
from fraudlane.operators.scoring import build_features, decide, enrich_transactions, score_rules
from fraudlane.sources.sinks import KEY_INDEX, publish_topic, stored, write_clustered, write_table
from fraudlane.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA, read_or_empty, read_table

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
ENRICHED_COLUMNS = ["partition", "offset", "tx_id", "client_id", "amount", "currency", "country", "merchant_cat",
                    "credit_limit", "account_age_days", "fraud_history", "country_declared", "risk_score", "customer_known"]
ALERT_COLUMNS = ["tx_id", "client_id", "timestamp", "score", "decision", "severity"]


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_messages")


def decode_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every landed message decoded into typed fields; undecodable payloads kept."""
    tune(spark)
    df = M.decode_messages(_messages(spark, root))
    return df.select("partition", "offset", "parsed", "tx_id", "client_id", "amount_text", "currency", "country",
                     "merchant_cat", "ip_address", "ts", "keys", "raw")


def apply_column_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Omitted fields take the table defaults; explicit nulls stay null."""
    tune(spark)
    df = M.apply_defaults(M.decode_messages(_messages(spark, root))).where("parsed")
    return df.select("partition", "offset", "tx_id", "client_id", "currency", "timestamp", "is_fraud",
                     "currency_defaulted", "timestamp_defaulted")


def assign_replay_ids(spark: SparkSession, root: str) -> DataFrame:
    """Replay-stable ids for parsed messages that carry no ``tx_id`` key."""
    tune(spark)
    df = M.assign_tx_ids(M.decode_messages(_messages(spark, root)))
    return df.where("id_assigned").select("partition", "offset", "tx_id")


def conform_message_types(spark: SparkSession, root: str) -> DataFrame:
    """Decoded fields coerced to ledger types, with the refusal flags."""
    tune(spark)
    df = M.conform_types(M.assign_tx_ids(M.apply_defaults(M.decode_messages(_messages(spark, root))))).where("parsed")
    return df.select("partition", "offset", "tx_id", "amount", "merchant_cat", "bad_tx_id", "bad_amount", "overflow", "too_long")


def validate_transactions(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every message as valid or rejected with sorted reasons; rejects go to a quarantine folder."""
    tune(spark)
    validated = M.validated_messages(_messages(spark, root))
    quarantine_dir = quarantine_dir or work_dir(spark, "quarantine")
    write_table(M.quarantine_rows(validated), quarantine_dir)
    return validated.select(M.VALIDATED_COLUMNS)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per broker day and reason, and their share of that day.

    One scan and one aggregation: every message contributes a ``__all__``
    marker next to its reasons, and the day total is read off the marker row.
    """
    tune(spark)
    v = M.validated_messages(_messages(spark, root))
    tags = F.array_union(F.array(F.lit("__all__")), F.col("reasons"))
    counts = v.select(F.to_date("broker_ts").alias("day"), F.explode(tags).alias("reason")).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    total = F.max(F.when(F.col("reason") == "__all__", F.col("rejected"))).over(Window.partitionBy("day"))
    out = counts.withColumn("_total", total).where(F.col("reason") != "__all__")
    return out.select("day", "reason", "rejected", (F.col("rejected") / F.col("_total")).alias("share"))


def dedupe_redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each distinct payload and how many messages carried it.

    Groups on a SHA-256 of the bytes plus their length rather than the bytes
    themselves, so the shuffle moves 40 bytes per message, not the payload.
    Null payloads are never copies: each stays a group of its own.
    """
    tune(spark)
    m = _messages(spark, root)
    digest = F.when(F.col("value").isNotNull(), F.concat(F.sha2(F.col("value"), 256), F.lit(":"), F.length("value").cast("string")))
    ident = F.coalesce(digest, F.concat(F.lit("null:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")))
    out = m.groupBy(ident.alias("_v")).agg(
        F.min(F.struct("broker_ts", "partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return out.select(F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                      F.col("_first.broker_ts").alias("broker_ts"), "copies")


def enriched_valid(spark: SparkSession, root: str) -> DataFrame:
    valid = M.valid_transactions(_messages(spark, root))
    return enrich_transactions(valid, read_table(spark, root, "client_profiles"))


def enrich_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages with their customer profile attributes; unknown clients kept."""
    tune(spark)
    return enriched_valid(spark, root).select(ENRICHED_COLUMNS)


def build_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and model features of the enriched valid messages."""
    tune(spark)
    df = build_features(enriched_valid(spark, root))
    return df.select("partition", "offset", "high_amount", "risky_country", "risky_merchant", "foreign_country",
                     "over_limit", "prior_fraud", "log_amount", "account_age")


def score_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-weight rule scores of the enriched valid messages."""
    tune(spark)
    return score_rules(build_features(enriched_valid(spark, root))).select("partition", "offset", "score")


def decide_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Accept / review / reject decisions from the rule scores."""
    tune(spark)
    return decide(score_rules(build_features(enriched_valid(spark, root)))).select("partition", "offset", "score", "decision")


def unscored_new_rows(valid: DataFrame, ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Valid transactions whose ``tx_id`` is not stored yet, first delivery per ``tx_id``, enriched.

    The first delivery is found with a map-side-combined ``min(struct)``; the
    stored check is an anti-join on the ledger's ``tx_id`` column only.
    """
    first = earliest_per_key(valid.drop("timestamp_defaulted"), ["tx_id"], ["broker_ts", "partition", "offset"])
    return enrich_transactions(first.join(ledger.select("tx_id"), "tx_id", "left_anti"), profiles)


def to_ledger_rows(scored: DataFrame) -> DataFrame:
    """Scored rows in the ledger's column order; ``created_at`` is the write time."""
    return scored.withColumns({"is_fraud": F.lit(False), "created_at": F.current_timestamp()}).select(LEDGER_COLUMNS)


def new_ledger_rows(valid: DataFrame, ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ledger rows of the valid transactions that ``ledger`` does not hold, scored by the rules and decided."""
    return to_ledger_rows(decide(score_rules(build_features(unscored_new_rows(valid, ledger, profiles)))))


def replay_rows(spark: SparkSession, root: str, ledger: DataFrame | None = None) -> DataFrame:
    """The rows a replay of the whole topic would append to ``ledger``, by default the stored one (not yet written)."""
    ledger = ledger if ledger is not None else read_table(spark, root, "tx_ledger")
    return new_ledger_rows(M.valid_transactions(_messages(spark, root)), ledger, read_table(spark, root, "client_profiles"))


def validated_once(messages: DataFrame) -> DataFrame:
    """All messages validated and stored, so that rejects and new rows are read from one decoding; only rejects keep their payload."""
    validated = M.validated_messages(messages)
    return stored(validated.withColumns({c: F.when(~F.col("valid"), F.col(c)) for c in ("raw", "value")}), "validated")


def replay_topic_to_ledger(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch replay of the whole topic into the ledger; safe to rerun.

    Each run writes its new ledger rows and rejected messages to a folder of its
    own below ``<out>/ledger`` and ``<out>/quarantine`` and returns the ledger
    rows it appended. Rows that earlier runs wrote there count as stored.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "replay")
    run = f"run={uuid.uuid4().hex}"
    validated = validated_once(_messages(spark, root))
    rejected = M.quarantine_rows(validated)
    known = read_or_empty(spark, f"{out}/quarantine", rejected.schema).select("partition", "offset")
    write_table(rejected.join(known, ["partition", "offset"], "left_anti").select(rejected.columns), f"{out}/quarantine/{run}")
    earlier = read_or_empty(spark, f"{out}/ledger", LEDGER_SCHEMA).select(LEDGER_COLUMNS)
    ledger = read_table(spark, root, "tx_ledger").select(LEDGER_COLUMNS).unionByName(earlier)
    write_table(new_ledger_rows(M.valid_rows(validated), ledger, read_table(spark, root, "client_profiles")), f"{out}/ledger/{run}", options=KEY_INDEX)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger/{run}")


def recover_quarantined_messages(
    spark: SparkSession, root: str, corrections: Mapping[str, Mapping[str, str]] = M.CORRECTIONS, out_dir: str | None = None
) -> DataFrame:
    """Repair rejected messages where their values can be recovered, and store their transactions once.

    Returns every rejected message with what became of it: ``stored``, ``duplicate`` of a transaction known from the
    ledger, the topic or an earlier message, or ``rejected`` for the reasons that remain. New ledger rows go to a
    folder of this run below ``<out>/ledger``, where later runs find them, and what stays rejected to ``<out>/quarantine``.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "recovered")
    run = f"run={uuid.uuid4().hex}"
    validated = validated_once(_messages(spark, root))
    rejected = validated.where(~F.col("valid")).select(MESSAGE_SCHEMA.names)
    repaired = stored(M.validated_messages(rejected, lambda decoded: M.repair_fields(decoded, corrections)), "repaired")
    kept = read_or_empty(spark, f"{out}/ledger", LEDGER_SCHEMA)
    known = [df.select("tx_id") for df in (M.valid_rows(validated), read_table(spark, root, "tx_ledger"), kept)]
    mended = repaired.where("valid")
    hits = reduce(DataFrame.unionByName, known).join(mended.select("tx_id").distinct(), "tx_id", "left_semi").distinct()
    in_order = Window.partitionBy("tx_id").orderBy("broker_ts", "partition", "offset")
    first = F.row_number().over(in_order) == 1
    judged = mended.withColumn("_first", first).join(hits.withColumn("_known", F.lit(True)), "tx_id", "left")
    outcome = F.when(F.col("_first") & F.col("_known").isNull(), "stored").otherwise("duplicate")
    judged = stored(judged.withColumn("outcome", outcome).drop("_first", "_known"), "judged")

    new = enrich_transactions(judged.where(F.col("outcome") == "stored"), read_table(spark, root, "client_profiles"))
    write_table(to_ledger_rows(decide(score_rules(build_features(new)))), f"{out}/ledger/{run}", options=KEY_INDEX)
    still = M.quarantine_rows(repaired)
    listed = read_or_empty(spark, f"{out}/quarantine", still.schema).select("partition", "offset")
    write_table(still.join(listed, ["partition", "offset"], "left_anti").select(still.columns), f"{out}/quarantine/{run}")
    fields = [c for c in M.VALIDATED_COLUMNS if c not in ("partition", "offset", "valid", "reasons")]
    empty = [F.lit(None).cast(judged.schema[c].dataType).alias(c) for c in fields]
    refused = repaired.where(~F.col("valid")).select("partition", "offset", F.lit("rejected").alias("outcome"), "reasons", *empty)
    return refused.unionByName(judged.select("partition", "offset", "outcome", "reasons", *fields))


def ledger_replay_idempotence(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The rows that a second replay into the same folder appends after a first one.

    A standing data-quality check: the replay is idempotent when this is empty.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "replay_check")
    replay_topic_to_ledger(spark, root, out)
    return replay_topic_to_ledger(spark, root, out).select(LEDGER_COLUMNS)


def daily_decision_report(spark: SparkSession, root: str) -> DataFrame:
    """New transactions of a replay per event day, decision and currency, with amounts."""
    tune(spark)
    rows = replay_rows(spark, root)
    return rows.groupBy(F.to_date("timestamp").alias("day"), "decision", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
    )


def alerts_for(rows: DataFrame) -> DataFrame:
    """Operator alerts: reject is critical, review is a warning, others none."""
    severity = F.when(F.col("decision") == "REJETER", "critical").when(F.col("decision") == "VÉRIFIER", "warning")
    return rows.withColumn("severity", severity).where(F.col("severity").isNotNull()).select(ALERT_COLUMNS)


def publish_operator_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alerts for the rows that replays appended, written as JSON to the alerts topic folder.

    Every appended row without an alert in the topic gets one, so a run that stopped after storing rows and
    before sending their alerts is made good by the next.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "alerts")
    replay_topic_to_ledger(spark, root, f"{out}/replay")
    sent = read_or_empty(spark, f"{out}/{TOPIC_ALERTS}", "tx_id string")
    alerts = stored(alerts_for(read_or_empty(spark, f"{out}/replay/ledger", LEDGER_SCHEMA)).join(sent, "tx_id", "left_anti").select(ALERT_COLUMNS), "new-alerts")
    publish_topic(M.encode_messages(alerts, F.col("tx_id")), {"kind": "files", "root": out}, TOPIC_ALERTS)
    return alerts


def encode_prediction_messages(spark: SparkSession, root: str, model_version: str = RULES_VERSION,
                               out_dir: str | None = None) -> DataFrame:
    """Ledger rows as JSON prediction messages, appended to the predictions topic folder."""
    tune(spark)
    ledger = read_table(spark, root, "tx_ledger")
    payload = ledger.select("tx_id", "client_id", "timestamp", "score", "decision", F.lit(model_version).alias("model_version"))
    msgs = M.encode_messages(payload)
    publish_topic(msgs.select("key", "value", "tx_id"), {"kind": "files", "root": out_dir or work_dir(spark, "topics")}, TOPIC_PREDICTIONS)
    return msgs.select("tx_id", "key", "value")


def publish_enriched_topic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Enriched valid messages as JSON on the enriched topic folder (copies included)."""
    tune(spark)
    enriched = enriched_valid(spark, root).select(
        "tx_id", "client_id", "amount", "currency", "country", "merchant_cat", "ip_address", "timestamp",
        "credit_limit", "account_age_days", "fraud_history", "country_declared", "risk_score", "customer_known",
        "partition", "offset",
    )
    payload = enriched.drop("partition", "offset")
    msgs = M.encode_messages(payload, F.col("tx_id"))
    publish_topic(msgs.select("key", "value", "tx_id"), {"kind": "files", "root": out_dir or work_dir(spark, "topics")}, TOPIC_ENRICHED)
    return msgs.select("tx_id", "value")


def replay_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages replaying a stored ``tx_id`` with different values (nulls equal)."""
    tune(spark)
    cols = ["client_id", "amount", "currency", "country", "merchant_cat", "ip_address"]
    valid = M.valid_transactions(_messages(spark, root)).select("partition", "offset", "tx_id", *cols)
    stored = read_table(spark, root, "tx_ledger").select("tx_id", *[F.col(c).alias(f"_s_{c}") for c in cols])
    joined = valid.join(stored, "tx_id", "inner")
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in cols]))
    return joined.select("partition", "offset", "tx_id", differing.alias("differing")).where(F.size("differing") > 0)


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How far broker time trails event time, per broker day."""
    tune(spark)
    valid = M.valid_transactions(_messages(spark, root)).where(~F.col("timestamp_defaulted"))
    late = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / F.lit(1e6)
    return valid.select(F.to_date("broker_ts").alias("day"), late.alias("s")).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("s") > 600).alias("late_10m"),
        F.count_if(F.col("s") > 3600).alias("late_1h"),
        F.count_if(F.col("s") > 86400).alias("late_1d"),
        F.max("s").alias("max_lateness_s"),
    )


def unknown_client_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages from clients without a profile, per event day."""
    tune(spark)
    e = enriched_valid(spark, root)
    unknown = ~F.col("customer_known")
    return e.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(unknown).alias("unknown"),
        F.count_distinct(F.when(unknown, F.col("client_id"))).alias("unknown_clients"),
    ).withColumn("unknown_share", F.col("unknown") / F.col("messages"))


def cluster_ledger_layout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the ledger partitioned by event date and decision; count rows per folder."""
    tune(spark)
    path = out_dir or work_dir(spark, "ledger_clustered")
    write_clustered(read_table(spark, root, "tx_ledger"), path)
    schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("tx_date", T.DateType())])
    back = spark.read.schema(schema).parquet(path)
    return back.groupBy("tx_date", "decision").agg(F.count(F.lit(1)).alias("rows"))


def load_customer_profiles(spark: SparkSession, root: str, incoming: DataFrame | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Insert the incoming clients that are not stored yet and return their rows.

    Of several incoming rows of a client the first created wins. Omitted
    columns take the table's defaults.
    """
    from fraudlane.operators.constraints import insert_if_absent
    from fraudlane.operators.defaults import with_profile_defaults

    tune(spark)
    stored = read_table(spark, root, "client_profiles")
    batch = with_profile_defaults(incoming if incoming is not None else read_table(spark, root, "client_profiles"))
    order = ["created_at", *(c for c in batch.columns if c not in ("client_id", "created_at"))]
    new = insert_if_absent(stored, batch, ["client_id"], order)
    path = f"{out_dir or work_dir(spark, 'profiles')}/client_profiles"
    write_table(new, path)
    return spark.read.schema(new.schema).parquet(path)


# Reference SQL (DuckDB, over views named like the tables) stating what each query returns.

DEDUPE_REDELIVERED_MESSAGES_SQL = """
WITH m AS (
  SELECT partition, "offset", broker_ts, value,
         row_number() OVER (PARTITION BY value ORDER BY broker_ts, partition, "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM tx_messages WHERE value IS NOT NULL)
SELECT partition, "offset", broker_ts, copies FROM m WHERE rn = 1
UNION ALL
SELECT partition, "offset", broker_ts, 1 FROM tx_messages WHERE value IS NULL
"""

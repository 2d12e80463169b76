"""The daily cycle: new transactions, then new verdicts, then every client's history.

Each stage reads what the earlier ones stored and ends by naming its files in the manifest of the home folder.
A cycle that stopped between two stages is completed by the next one, which counts what both appended.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.config import tune, work_dir
from fraudlane.operators import feedback as FB
from fraudlane.operators import messages as M
from fraudlane.plans.feedback import storable_verdicts
from fraudlane.plans.ledger import new_ledger_rows, validated_once
from fraudlane.sources.manifest import HOME_SETTING, Manifest, new_folder, read_manifest, unread_messages, write_manifest
from fraudlane.sources.sinks import KEY_INDEX, stored, write_table
from fraudlane.sources.tables import PROFILE_SCHEMA, SCHEMAS, VERDICT_SCHEMA, read_original, table_path

DELIVERY = ["broker_ts", "partition", "offset"]
PARKED_SCHEMA = T.StructType([f for f in SCHEMAS["verdict_feed"].fields if f.name in DELIVERY] + VERDICT_SCHEMA.fields[1:])


def _table(spark: SparkSession, root: str, manifest: Manifest, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(*manifest.tables.get(name, [table_path(root, name)]))


def _fresh(spark: SparkSession, manifest: Manifest, name: str) -> DataFrame:
    folders = manifest.fresh.get(name, [])
    return spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[name])


def store_transactions(spark: SparkSession, root: str, home: str) -> None:
    """Append the topic's unread new transactions to the ledger and its rejected messages to the quarantine."""
    manifest = read_manifest(spark, home)
    unread, offsets = unread_messages(read_original(spark, root, "tx_messages"), "tx_messages", manifest)
    validated = validated_once(unread)
    rejected, appended = new_folder(home, "rejected_transactions"), new_folder(home, "tx_ledger")
    M.quarantine_rows(validated).write.parquet(rejected)
    new = new_ledger_rows(M.valid_rows(validated), _table(spark, root, manifest, "tx_ledger"), _table(spark, root, manifest, "client_profiles"))
    write_table(new, appended, options=KEY_INDEX)
    manifest = manifest.appended("rejected_transactions", rejected).appended("tx_ledger", appended, table_path(root, "tx_ledger"))
    write_manifest(spark, home, replace(manifest, offsets=offsets))


def store_verdicts(spark: SparkSession, root: str, home: str) -> None:
    """Append unread verdicts on stored transactions, and those parked earlier whose transaction has come since.

    Verdicts get their ids in the order of their first delivery, so that of two with the same time the later one counts.
    """
    manifest = read_manifest(spark, home)
    unread, offsets = unread_messages(read_original(spark, root, "verdict_feed"), "verdict_feed", manifest)
    decoded = stored(M.decode_verdicts(unread), "decoded-verdicts")
    rejected, appended, parked = (new_folder(home, name) for name in ("rejected_verdicts", "verdicts", "parked_verdicts"))
    decoded.where("NOT valid").select("partition", "offset", "broker_ts", "reasons", "raw").write.parquet(rejected)
    waiting = decoded.where("valid").select(PARKED_SCHEMA.names)
    if "parked_verdicts" in manifest.tables:
        waiting = waiting.unionByName(spark.read.schema(PARKED_SCHEMA).parquet(*manifest.tables["parked_verdicts"]))
    named = waiting.where("tx_id IS NOT NULL").select("tx_id").distinct()
    known = stored(_table(spark, root, manifest, "tx_ledger").select("tx_id").join(named, "tx_id", "left_semi"), "judged-transactions")
    before = _table(spark, root, manifest, "verdicts")
    last_id = before.agg(F.max("id")).first()[0] or 0
    storable_verdicts(waiting, known, before, last_id, DELIVERY).write.parquet(appended)
    waiting.where("tx_id IS NOT NULL").join(known, "tx_id", "left_anti").select(PARKED_SCHEMA.names).write.parquet(parked)
    manifest = manifest.appended("rejected_verdicts", rejected).appended("verdicts", appended, table_path(root, "verdicts"))
    write_manifest(spark, home, replace(manifest.replaced("parked_verdicts", parked), offsets=offsets))


def refresh_profiles(spark: SparkSession, root: str, home: str) -> DataFrame:
    """Write the refreshed profile table and complete the cycle; returns each client's history and new rows."""
    manifest = read_manifest(spark, home)
    profiles, ledger = read_original(spark, root, "client_profiles"), _table(spark, root, manifest, "tx_ledger")
    history = FB.customer_history(profiles, ledger, _table(spark, root, manifest, "verdicts"))
    transactions = _fresh(spark, manifest, "tx_ledger").groupBy("client_id").agg(F.count("*").alias("new_transactions"))
    judged = _fresh(spark, manifest, "verdicts").select("tx_id").join(ledger.select("tx_id", "client_id"), "tx_id")
    counted = history.join(transactions, "client_id", "left").join(judged.groupBy("client_id").agg(F.count("*").alias("new_verdicts")), "client_id", "left")
    result = stored(counted.na.fill(0, ["new_transactions", "new_verdicts"]), "cycle-histories")
    refreshed = new_folder(home, "client_profiles")
    kept = profiles.drop("fraud_history", "risk_score").join(result.drop("new_transactions", "new_verdicts"), "client_id")
    kept.select(PROFILE_SCHEMA.names).write.parquet(refreshed)
    write_manifest(spark, home, replace(manifest.replaced("client_profiles", refreshed), fresh={}))
    return result


def run_daily_cycle(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Store new transactions and verdicts, refresh all client histories, and return them with the new rows' counts.

    ``root`` holds the topics and the tables to start from. What the cycle stores stays below ``home``, by default
    the folder that ``spark.fraudlane.home`` names, else one for this run alone. The next cycle with the same home
    reads on where this one stopped. Histories always start from the profiles in ``root``, so nothing is counted twice.
    """
    tune(spark)
    home = home or spark.conf.get(HOME_SETTING, None) or work_dir(spark, "cycle")
    store_transactions(spark, root, home)
    store_verdicts(spark, root, home)
    return refresh_profiles(spark, root, home)

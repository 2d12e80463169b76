"""Warnings about clients who go on paying after one of their transactions was confirmed as fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.config import TOPIC_ALERTS, tune, work_dir
from fraudlane.operators import messages as M
from fraudlane.operators.constraints import earliest_per_key, without_stored_few
from fraudlane.operators.totals import totals_at
from fraudlane.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA, VERDICT_SCHEMA, read_or_empty, read_table
from fraudlane.streaming.jobs import _decode_valid, _publish, _start, _topic
from fraudlane.streaming.runner import earlier_batches, run_available, write_batch

DELIVERY = ["broker_ts", "partition", "offset"]
BATCH = T.StructField("batch", T.LongType())
_PLACE = [MESSAGE_SCHEMA[c] for c in DELIVERY]
ARRIVED = T.StructType([*_PLACE, LEDGER_SCHEMA["tx_id"], LEDGER_SCHEMA["client_id"], BATCH])
GIVEN = T.StructType([*_PLACE, *[VERDICT_SCHEMA[c] for c in ("tx_id", "labeled_at", "is_fraud")], BATCH])
ALERTS = T.StructType([*_PLACE[1:], LEDGER_SCHEMA["tx_id"], LEDGER_SCHEMA["client_id"], T.StructField("known_frauds", T.LongType()), BATCH])


def fraud_changes(verdicts: DataFrame, owners: DataFrame) -> DataFrame:
    """When each client's number of transactions held to be fraud changed, and by how much: ``client_id, at, known_frauds``.

    ``owners`` tells the client of each transaction and when it arrived, null if it was stored before. A verdict takes
    effect at its delivery, but not before its transaction. Of those in effect the one with the latest ``labeled_at`` counts.
    """
    at = F.greatest(F.unix_micros("broker_ts"), F.unix_micros("arrived"))
    rank = F.max(F.struct("labeled_at", *DELIVERY, "is_fraud")).alias("best")
    known = verdicts.join(owners, "tx_id").groupBy("tx_id", "client_id", at.alias("at")).agg(rank)
    in_order = Window.partitionBy("tx_id").orderBy("at")
    held = known.withColumn("held", F.max("best").over(in_order.rowsBetween(Window.unboundedPreceding, 0))["is_fraud"].cast("long"))
    change = F.col("held") - F.coalesce(F.lag("held").over(in_order), F.lit(0))
    return held.select("client_id", "at", change.alias("known_frauds")).where("known_frauds <> 0")


def stream_compromised_clients(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transaction_transport: dict | None = None, verdict_transport: dict | None = None,
) -> DataFrame:
    """Alert on every new transaction of a client with a fraud confirmed before it arrived.

    Two streams keep the new transactions and the verdicts as they come, each in the order of its own topic. Once both
    have read what is there, the transactions of this run are held against all verdicts by time of delivery, so it
    does not matter how the topics were cut into batches. Alerts already in the topic are not sent again, and those that a
    stopped run left out are sent by the next. Returns the alerts of all runs.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "compromised_clients")

    def keep_new(batch: DataFrame, bid: int) -> None:
        first = earliest_per_key(batch.select(ARRIVED.names[:-1]), ["tx_id"], DELIVERY)
        write_batch(without_stored_few(first, read_table(spark, root, "tx_ledger"), "tx_id"), f"{out}/transactions", bid)

    def keep_verdicts(batch: DataFrame, bid: int) -> None:
        write_batch(batch.where(F.col("valid") & F.col("tx_id").isNotNull()).select(GIVEN.names[:-1]), f"{out}/verdicts", bid)

    transactions = _topic(spark, root, "tx_messages", max_files_per_trigger, transaction_transport)
    run_available(_start(transactions, keep_new, f"{out}/_checkpoint/transactions", _decode_valid))
    feed = _topic(spark, root, "verdict_feed", max_files_per_trigger, verdict_transport)
    run_available(_start(feed, keep_verdicts, f"{out}/_checkpoint/verdicts", M.decode_verdicts))

    judged = read_or_empty(spark, f"{out}/judged", "upto bigint").agg(F.max("upto")).first()[0]
    arrived = read_or_empty(spark, f"{out}/transactions", ARRIVED)
    last = arrived.agg(F.max("batch")).first()[0]
    if last is not None and last != judged:
        appended = earliest_per_key(arrived, ["tx_id"], DELIVERY)
        owners = appended.select("tx_id", "client_id", F.col("broker_ts").alias("arrived")).unionByName(
            read_table(spark, root, "tx_ledger").select("tx_id", "client_id", F.lit(None).cast("timestamp").alias("arrived"))
        )
        changes = fraud_changes(read_or_empty(spark, f"{out}/verdicts", GIVEN), owners)
        new = appended.where(F.col("batch") > (-1 if judged is None else judged)).withColumn("at", F.unix_micros("broker_ts") - 1)
        warned = totals_at(new, changes, "client_id", "at", ["known_frauds"]).where("known_frauds > 0")
        known = earlier_batches(spark, f"{out}/alerts", T.StructType(ALERTS.fields[:-1]), last).select("partition", "offset")
        write_batch(warned.join(known, ["partition", "offset"], "left_anti").select(ALERTS.names[:-1]), f"{out}/alerts", last)
        topic = f"{out}/topics/{TOPIC_ALERTS}"
        sent = earlier_batches(spark, topic, T.StructType([LEDGER_SCHEMA["tx_id"]]), last)
        _publish(read_or_empty(spark, f"{out}/alerts", ALERTS).drop("batch").join(sent, "tx_id", "left_anti"), topic, last)
        write_batch(spark.createDataFrame([(last,)], "upto bigint"), f"{out}/judged", last)
    return read_or_empty(spark, f"{out}/alerts", ALERTS).select(ALERTS.names[:-1])

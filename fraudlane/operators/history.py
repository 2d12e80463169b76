"""What was known about a client at a transaction: confirmed frauds, mean score and the transactions before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.functions.expressions import floor_div, is_number
from fraudlane.operators.feedback import latest_verdicts
from fraudlane.operators.totals import HOUR_MICROS, totals_at


def history_at_transaction(tx: DataFrame, profiles: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each transaction's client history from strictly earlier transactions and the verdicts given by then.

    An earlier transaction starts to count one microsecond after its own time. A verdict that changes what is held true of a
    transaction adds or takes away a fraud at its own time, so one overturned later still counts in between.
    Transactions without a time give no row.
    """
    t = tx.where(F.col("timestamp").isNotNull()).select("tx_id", "client_id", F.unix_micros("timestamp").alias("at"), "score")
    scored = is_number(F.col("score"))
    past = t.select(
        "client_id", (F.col("at") + 1).alias("at"), F.lit(1).cast("long").alias("earlier"), scored.cast("long").alias("scored"),
        F.when(scored, F.col("score")).otherwise(0.0).alias("total"), F.lit(0).cast("long").alias("frauds"),
    )
    in_order = Window.partitionBy("tx_id").orderBy("labeled_at", "id")
    fraud = F.col("is_fraud").cast("long")
    change = fraud - F.coalesce(F.lag(fraud).over(in_order), F.lit(0))
    given = verdicts.where(F.col("tx_id").isNotNull() & F.col("labeled_at").isNotNull())
    changes = given.select("tx_id", F.unix_micros("labeled_at").alias("given"), change.alias("frauds")).where("frauds <> 0")
    judged = changes.join(t, "tx_id").select("client_id", F.greatest("given", F.col("at") + 1).alias("at"), "frauds")
    none = {"earlier": F.lit(0).cast("long"), "scored": F.lit(0).cast("long"), "total": F.lit(0.0)}
    events = past.unionByName(judged.withColumns(none))
    out = totals_at(t.drop("score"), events, "client_id", "at", ["earlier", "scored", "total", "frauds"])
    out = out.join(profiles.select("client_id", "fraud_history", "risk_score"), "client_id", "left")
    return out.select(
        "tx_id", "client_id", "earlier",
        (F.coalesce("fraud_history", F.lit(0)) + F.col("frauds")).cast("int").alias("fraud_history"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).otherwise(F.col("risk_score")).alias("risk_score"),
    )


def latest_before(tx: DataFrame, wanted: str, fields: list[str], n: int) -> DataFrame:
    """``tx_id, recent`` of the rows where the column ``wanted`` is true.

    ``recent`` has ``fields`` of the client's last ``n`` transactions before that one by time and id, newest first. They
    are among those of the same hour and the last ``n`` of each of the ``n`` active hours before, so no task sorts a
    client's whole history. Transactions without a time give no row.
    """
    entry = F.struct("timestamp", "tx_id", F.struct(*fields).alias("shown"))
    hour = floor_div(F.unix_micros("timestamp"), HOUR_MICROS).alias("_hour")
    # Asking for the hour, which a join below needs, and not for the time lets Spark use one shuffle of these rows for both of their uses.
    rows = tx.select("client_id", hour, "timestamp", "tx_id", wanted, entry.alias("_entry")).where("_hour IS NOT NULL")
    in_hour = Window.partitionBy("client_id", "_hour").orderBy("timestamp", "tx_id")
    later = F.count(F.lit(1)).over(in_hour.rowsBetween(1, n))
    hours = rows.withColumn("_later", later).groupBy("client_id", "_hour").agg(
        F.collect_list(F.when(F.col("_later") < n, F.col("_entry"))).alias("_last"), F.max(wanted).alias("_needed")
    )
    hours_before = Window.partitionBy("client_id").orderBy("_hour").rowsBetween(-n, -1)
    carried = hours.withColumn("_before", F.collect_list("_last").over(hours_before)).where("_needed")
    carried = carried.select("client_id", "_hour", F.slice(F.sort_array(F.flatten("_before"), False), 1, n).alias("_carried"))
    same_hour = F.collect_list("_entry").over(in_hour.rowsBetween(-n, -1))
    out = rows.withColumn("_same", same_hour).where(wanted).join(carried, ["client_id", "_hour"])
    newest = F.slice(F.concat(F.reverse("_same"), "_carried"), 1, n)
    return out.select("tx_id", F.transform(newest, lambda e: e["shown"]).alias("recent"))


def case_files(candidates: DataFrame, tx: DataFrame, profiles: DataFrame, verdicts: DataFrame, recent: int = 10) -> DataFrame:
    """One file for each of the ledger rows ``candidates``: profile, confirmed frauds and the client's latest transactions before.

    A candidate without a time has an empty ``recent``, and one without a profile has null attributes.
    ``candidates`` is read several times, so it should be cheap to read.
    """
    labels = latest_verdicts(verdicts).select("tx_id", F.col("is_fraud").alias("verdict"))
    waiting = candidates.select("tx_id", "client_id", "score")
    theirs = tx.drop("is_fraud").join(waiting.select("client_id").distinct(), "client_id", "left_semi").join(labels, "tx_id", "left")
    theirs = theirs.withColumnRenamed("verdict", "is_fraud")
    marked = theirs.join(waiting.select("tx_id", F.lit(True).alias("waiting")).distinct(), "tx_id", "left")
    frauds = theirs.where("is_fraud").groupBy("client_id").agg(F.count(F.lit(1)).alias("frauds"))
    before = latest_before(marked, "waiting", ["tx_id", "timestamp", "amount", "currency", "country", "merchant_cat", "is_fraud"], recent)
    out = waiting.join(before, "tx_id", "left").join(frauds, "client_id", "left")
    out = out.join(profiles.select("client_id", "credit_limit", "country_declared"), "client_id", "left")
    return out.select(
        "tx_id", "client_id", "score", "credit_limit", "country_declared", F.coalesce("frauds", F.lit(0)).alias("frauds"),
        F.coalesce("recent", F.array().cast(before.schema["recent"].dataType)).alias("recent"),
    )

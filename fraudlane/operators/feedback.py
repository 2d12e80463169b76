"""Reviewer verdicts: the current verdict per transaction, applying verdicts to
the ledger, customer histories and reviewer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _recency(labeled_at: str = "labeled_at", id_col: str = "id"):
    """Sort key for 'latest verdict': a null ``labeled_at`` is the earliest, ties go to the higher id."""
    return [F.col(labeled_at).isNotNull(), F.col(labeled_at), F.col(id_col)]


def latest_verdicts(verdicts: DataFrame, as_of=None) -> DataFrame:
    """One row per non-null ``tx_id``: its current verdict and the verdict count.

    Computed with ``max(struct(...))`` in a hash aggregate: no per-group sort,
    and the partial aggregate runs before the shuffle.
    """
    v = verdicts.where(F.col("tx_id").isNotNull())
    if as_of is not None:
        v = v.where(F.col("labeled_at") <= F.lit(as_of).cast("timestamp"))
    best = F.max(F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_recency())], "is_fraud", "labeled_by", "labeled_at", "id"))
    out = v.groupBy("tx_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("verdicts"))
    return out.select(
        "tx_id",
        F.col("_b.is_fraud").alias("is_fraud"),
        F.col("_b.labeled_by").alias("labeled_by"),
        F.col("_b.labeled_at").alias("labeled_at"),
        F.col("_b.id").alias("id"),
        "verdicts",
    )


def apply_labels(tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``is_fraud`` from the current verdict, else the stored flag; adds ``is_labeled``."""
    current = latest_verdicts(verdicts).select("tx_id", F.col("is_fraud").alias("_verdict"), F.lit(True).alias("_has"))
    out = tx.join(current, "tx_id", "left")
    return out.withColumns(
        {
            "is_labeled": F.coalesce(F.col("_has"), F.lit(False)),
            "is_fraud": F.when(F.col("_has"), F.col("_verdict")).otherwise(F.col("is_fraud")),
        }
    ).drop("_verdict", "_has")


def labelled_transactions(tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Ledger rows that have a current verdict, with ``label`` = that verdict."""
    current = latest_verdicts(verdicts).select("tx_id", F.col("is_fraud").alias("label"))
    return tx.join(current, "tx_id", "inner")


def customer_history(profiles: DataFrame, tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each profile's fraud count and mean score, always from the seeded profile.

    ``fraud_history`` = seeded count (0 if null) + the client's ledger
    transactions whose current verdict is fraud. ``risk_score`` = mean of the
    client's valid ledger scores, or the stored value when there is none.
    """
    current = latest_verdicts(verdicts).select("tx_id", F.col("is_fraud").alias("_verdict"))
    scored = tx.select("tx_id", "client_id", "score").join(current, "tx_id", "left")
    valid_score = F.when(~F.isnan("score"), F.col("score"))
    per_client = scored.groupBy("client_id").agg(
        F.count_if(F.coalesce(F.col("_verdict"), F.lit(False))).alias("_frauds"),
        F.avg(valid_score).alias("_mean"),
    )
    out = profiles.select("client_id", "fraud_history", "risk_score").join(per_client, "client_id", "left")
    return out.select(
        "client_id",
        (F.coalesce(F.col("fraud_history"), F.lit(0)) + F.coalesce(F.col("_frauds"), F.lit(0))).cast("int").alias("fraud_history"),
        F.coalesce(F.col("_mean"), F.col("risk_score")).alias("risk_score"),
    )


def reviewer_name(c) -> F.Column:
    return F.lower(F.trim(c))


def reviewer_workload(verdicts: DataFrame) -> DataFrame:
    """Verdicts per reviewer and day, and how many were later overturned.

    A verdict is overturned when it is not its transaction's current verdict
    and disagrees with it.
    """
    current = latest_verdicts(verdicts).select("tx_id", F.col("id").alias("_cur_id"), F.col("is_fraud").alias("_cur"))
    v = verdicts.where(F.col("labeled_at").isNotNull()).join(current, "tx_id", "left")
    overturned = (F.col("_cur_id").isNotNull() & (F.col("id") != F.col("_cur_id")) & (F.col("is_fraud") != F.col("_cur")))
    return v.groupBy(reviewer_name(F.col("labeled_by")).alias("reviewer"), F.to_date("labeled_at").alias("day")).agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("is_fraud")).alias("fraud_verdicts"),
        F.count_if(F.coalesce(overturned, F.lit(False))).alias("overturned"),
    )


def verdict_overturns(verdicts: DataFrame) -> DataFrame:
    """Transactions whose verdicts changed: first, current and the number of flips.

    Only transactions with both a true and a false verdict are ordered, so
    the window sorts small groups only.
    """
    v = verdicts.where(F.col("tx_id").isNotNull())
    mixed = v.groupBy("tx_id").agg(F.count_if("is_fraud").alias("_t"), F.count_if(~F.col("is_fraud")).alias("_f")).where(
        (F.col("_t") > 0) & (F.col("_f") > 0)
    ).select("tx_id")
    w = Window.partitionBy("tx_id").orderBy(F.col("labeled_at").asc_nulls_first(), F.col("id").asc())
    seq = v.join(mixed, "tx_id", "left_semi").withColumn("_prev", F.lag("is_fraud").over(w))
    ordered = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_recency())], "is_fraud")
    return seq.groupBy("tx_id").agg(
        F.min(ordered)["is_fraud"].alias("first_is_fraud"),
        F.max(ordered)["is_fraud"].alias("current_is_fraud"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("is_fraud"))).alias("changes"),
    )


def verdict_latency_profile(verdicts: DataFrame, tx: DataFrame) -> DataFrame:
    """Time from a transaction's event time to each verdict on it, per reviewer and verdict day.

    Only verdicts with a time on stored transactions with a time count. A
    verdict is its transaction's first (earliest, then lowest id) and/or
    current (latest, then highest id). The first and current ids come from
    a hash aggregate per ``tx_id`` joined back on the same key as the ledger,
    so a transaction with very many verdicts is combined map-side, not sorted
    in one task. Latencies are in seconds; a negative one is a verdict stamped
    before its transaction (``early_verdicts``).
    """
    v = verdicts.where(F.col("tx_id").isNotNull() & F.col("labeled_at").isNotNull()).select(
        "id", "tx_id", "labeled_by", "labeled_at"
    )
    t = tx.where(F.col("timestamp").isNotNull()).select("tx_id", F.col("timestamp").alias("_event"))
    order = F.struct("labeled_at", "id")
    ends = v.groupBy("tx_id").agg(F.min(order)["id"].alias("_first"), F.max(order)["id"].alias("_current"))
    latency = (F.unix_micros("labeled_at") - F.unix_micros("_event")) / F.lit(1_000_000.0)
    rows = v.join(t, "tx_id").join(ends, "tx_id").select(
        "labeled_by",
        F.to_date("labeled_at").alias("day"),
        latency.alias("_lat"),
        (F.col("id") == F.col("_first")).alias("_is_first"),
        (F.col("id") == F.col("_current")).alias("_is_current"),
    )
    return rows.groupBy(reviewer_name(F.col("labeled_by")).alias("labeled_by"), "day").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if("_is_first").alias("first_verdicts"),
        F.count_if("_is_current").alias("current_verdicts"),
        F.avg("_lat").alias("mean_latency_s"),
        F.max("_lat").alias("max_latency_s"),
        F.avg(F.when(F.col("_is_first"), F.col("_lat"))).alias("mean_first_latency_s"),
        F.count_if((F.col("_lat") >= 0) & (F.col("_lat") <= 3600)).alias("within_1h"),
        F.count_if(F.col("_lat") < 0).alias("early_verdicts"),
    )

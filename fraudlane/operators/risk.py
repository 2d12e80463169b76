"""Fraud signals that look beyond one transaction: unusual amounts, travel, shared addresses, drifting inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.config import ACCEPT, REJECT, REVIEW, work_dir
from fraudlane.functions.expressions import decide_expr
from fraudlane.operators.components import connected_components
from fraudlane.operators.feedback import labelled_transactions
from fraudlane.operators.scoring import build_features, enrich_transactions, score_rules
from fraudlane.sources.sinks import stored

#: Model inputs whose shares of rows are compared between two periods.
DRIFT_FEATURES = [
    "currency", "country", "merchant_cat", "high_amount", "risky_country", "risky_merchant", "foreign_country", "over_limit", "prior_fraud",
]


def trailing_medians(tx: DataFrame, days: int = 30) -> DataFrame:
    """Exact median amount per client, currency and active day over the ``days`` days before that day.

    ``tx`` holds ``client_id, currency, day, amount`` with amounts above zero. Amounts are counted per
    narrow band first, each about 1% wide, which tells the band that holds the median; only the counts of that
    band are then put in order. So no task sorts all amounts of a client, however active.
    """
    client = ["client_id", "currency"]
    band = F.floor(F.log(F.col("amount").cast("double")) * 64)
    daily = tx.groupBy(*client, "day", band.alias("band"), "amount").agg(F.count(F.lit(1)).alias("n"))
    active = tx.groupBy(*client).agg(F.collect_set("day").alias("_days"))
    later = F.filter("_days", lambda d: (d > F.col("day")) & (d <= F.date_add("day", days)))

    def in_histories(counts: DataFrame) -> DataFrame:
        """Every count once for each later active day whose history it is in."""
        return counts.join(active, client).withColumn("day", F.explode(later)).drop("_days")

    bands = in_histories(daily.groupBy(*client, "day", "band").agg(F.sum("n").alias("n")))
    bands = bands.groupBy(*client, "day", "band").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*client, "day")
    up_to = F.sum("n").over(group.orderBy("band").rowsBetween(Window.unboundedPreceding, 0))
    middle = (
        bands.withColumns({"history": F.sum("n").over(group), "_below": up_to - F.col("n")})
        .withColumns({"_low": F.floor((F.col("history") + 1) / 2), "_high": F.floor(F.col("history") / 2) + 1})
        .where((F.col("_below") < F.col("_high")) & (F.col("_below") + F.col("n") >= F.col("_low")))
        .drop("n")
    )
    keys = [*client, "day", "band"]
    # Keep only the bands that some day's median needs before spreading single amounts over later days.
    wanted = middle.select(*client, "band").distinct()
    near = daily.join(wanted, [*client, "band"], "left_semi")
    fine = in_histories(near).groupBy(*keys, "amount").agg(F.sum("n").alias("n"))
    fine = fine.join(middle, keys)
    reached = F.col("_below") + F.sum("n").over(Window.partitionBy(*keys).orderBy("amount").rowsBetween(Window.unboundedPreceding, 0))
    ends = fine.withColumn("_reached", reached).groupBy(*client, "day").agg(
        F.max("history").alias("history"),
        F.min(F.when(F.col("_reached") >= F.col("_low"), F.col("amount"))).alias("_a"),
        F.min(F.when(F.col("_reached") >= F.col("_high"), F.col("amount"))).alias("_b"),
    )
    return ends.select(*client, "day", "history", ((F.col("_a") + F.col("_b")) / 2).cast("decimal(13,3)").alias("median_amount"))


def amount_outliers(tx: DataFrame, multiple: float = 3, days: int = 30) -> DataFrame:
    """Transactions above ``multiple`` times the client's median amount of the ``days`` days before, same currency.

    The transaction's own day is left out, so a burst cannot raise its own baseline. Refunds neither
    count nor get judged; a transaction without history gives no row.
    """
    t = tx.where(F.col("timestamp").isNotNull() & (F.col("amount") > 0)).select(
        "tx_id", "client_id", "currency", "amount", F.to_date("timestamp").alias("day")
    )
    m = trailing_medians(t.drop("tx_id"), days)
    above = F.col("amount") > F.col("median_amount") * F.lit(Decimal(str(multiple)))
    return t.join(m, ["client_id", "currency", "day"]).where(above).select("tx_id", "client_id", "currency", "amount", "median_amount", "history")


def impossible_travel(tx: DataFrame, within_s: int = 3600) -> DataFrame:
    """Transactions in another country less than ``within_s`` seconds after the same client's previous one.

    Time is cut into slots of that length, so the previous transaction lies in the same slot or is
    the last of the slot before, which is carried over. No task holds more than one client's slot.
    """
    t = tx.where(F.col("timestamp").isNotNull() & F.col("country").isNotNull()).select(
        "client_id", F.floor(F.unix_micros("timestamp") / (within_s * 1_000_000)).alias("slot"), "timestamp", "tx_id", "country"
    )
    last = t.groupBy("client_id", "slot").agg(F.max(F.struct("timestamp", "tx_id", "country")).alias("_l"))
    carried = last.select("client_id", (F.col("slot") + 1).alias("slot"), "_l.*", F.lit(True).alias("carried"))
    rows = t.withColumn("carried", F.lit(False)).unionByName(carried)
    order = Window.partitionBy("client_id", "slot").orderBy("timestamp", "tx_id")
    before = F.lag(F.struct("timestamp", "tx_id", "country")).over(order)
    gap = (F.unix_micros("timestamp") - F.unix_micros("_p.timestamp")) / F.lit(1_000_000.0)
    return (
        rows.withColumn("_p", before).withColumn("gap_s", gap)
        .where(~F.col("carried") & (F.col("country") != F.col("_p.country")) & (F.col("gap_s") < within_s))
        .select("tx_id", "client_id", "country", F.col("_p.tx_id").alias("previous_tx_id"), F.col("_p.country").alias("previous_country"), "gap_s")
    )


def clients_by_address(tx: DataFrame) -> DataFrame:
    """Transactions per address, day and client. Case and outer spaces of an address do not matter."""
    address = F.lower(F.trim("ip_address"))
    return tx.where(address != "").groupBy(address.alias("ip_address"), F.to_date("timestamp").alias("day"), "client_id").agg(
        F.count(F.lit(1)).alias("transactions")
    )


def shared_addresses(tx: DataFrame) -> DataFrame:
    """Distinct clients and transactions per address and day, counted from one row per client."""
    return clients_by_address(tx).groupBy("ip_address", "day").agg(
        F.count("client_id").alias("clients"), F.sum("transactions").alias("transactions")
    )


def address_groups(tx: DataFrame, max_clients: int = 20) -> DataFrame:
    """Clients who shared an address on a day: ``ip_address, day, client_id`` and ``first_client``, the smallest of them.

    An address with more than ``max_clients`` clients on a day is a public gateway and links nobody on that day.
    """
    seen = clients_by_address(tx.where(F.col("timestamp").isNotNull() & F.col("client_id").isNotNull())).drop("transactions")
    groups = seen.groupBy("ip_address", "day").agg(F.count(F.lit(1)).alias("_n"), F.min("client_id").alias("first_client"))
    return seen.join(groups.where(F.col("_n").between(2, max_clients)).drop("_n"), ["ip_address", "day"])


def client_rings(tx: DataFrame, max_clients: int = 20) -> DataFrame:
    """Clients connected, directly or through others, by addresses they shared on a day.

    Each client of an address is linked to its smallest one only, which connects the
    same clients as linking every pair.
    """
    rings = connected_components(address_groups(tx, max_clients), "client_id", "first_client")
    sizes = rings.groupBy("component_id").agg(F.count(F.lit(1)).alias("ring_clients"))
    return rings.join(sizes, "component_id").select(F.col("id").alias("client_id"), F.col("component_id").alias("ring_id"), "ring_clients")


def link_distances(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Fewest links from each client to one of ``sources``, and which: ``client_id, hops, nearest``.

    Clients in one group of ``groups`` are linked. Each step goes from the clients reached last to everyone in their
    groups, so all steps together move each client's groups a few times only. Clients who reach no source give no row.
    """
    spark = groups.sparkSession
    groups = stored(groups.select("ip_address", "day", "client_id"), "address-groups")
    folder, hops = work_dir(spark, "distances"), 0
    reached = sources.select("client_id", F.col("client_id").alias("nearest")).distinct()
    while True:
        reached.write.parquet(f"{folder}/hops={hops}")
        found = spark.read.schema("client_id string, nearest string, hops int").parquet(folder)
        last = found.where(F.col("hops") == hops)
        if not last.take(1):
            return found.select("client_id", "hops", "nearest")
        near = groups.join(last, "client_id").groupBy("ip_address", "day").agg(F.min("nearest").alias("nearest"))
        everyone = groups.join(near, ["ip_address", "day"]).groupBy("client_id").agg(F.min("nearest").alias("nearest"))
        # A neighbour of the clients reached last was reached with them, one step before, or is new.
        reached = everyone.join(found.where(F.col("hops") >= hops - 1), "client_id", "left_anti")
        hops += 1


def fraud_losses(tx: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per day and currency: confirmed fraud by what was decided about it, and honest spending rejected.

    The current verdict tells fraud from honest. Any decision but accept or reject counts as reviewed.
    """
    fraud, decision = F.col("label"), F.coalesce("decision", F.lit(""))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("decimal(22,2)")

    return labelled_transactions(tx, verdicts).groupBy(F.to_date("timestamp").alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(fraud).alias("frauds"),
        total(fraud & (decision == ACCEPT)).alias("lost_amount"),
        total(fraud & (decision == REJECT)).alias("stopped_amount"),
        total(fraud & ~decision.isin(ACCEPT, REJECT)).alias("reviewed_amount"),
        total(~fraud & (decision == REJECT)).alias("blocked_amount"),
    )


def feature_drift(tx: DataFrame, profiles: DataFrame, cutoff: str) -> DataFrame:
    """How far the shares of each model input's values moved from before ``cutoff`` to after it.

    ``drift`` is half the sum of the absolute differences in share: 0 for equal shares, 1 for no common value,
    null when either side is empty.
    """
    spark = tx.sparkSession
    rows = build_features(enrich_transactions(tx.where(F.col("timestamp").isNotNull()), profiles))
    after = F.col("timestamp") >= F.lit(cutoff).cast("timestamp")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in DRIFT_FEATURES]))
    counts = rows.select(after.alias("after"), values.alias("_v")).groupBy("_v.feature", "_v.value").agg(
        F.count_if(~F.col("after")).alias("before"), F.count_if("after").alias("after")
    )
    totals = counts.groupBy("feature").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), F.count_if(F.col("before") == 0).alias("new_values")
    )
    moved = F.abs(F.try_divide("before", "rows_before") - F.try_divide("after", "rows_after"))
    drift = counts.join(totals, "feature").groupBy("feature").agg((F.sum(moved) / 2).alias("drift"))
    features = spark.range(1).select(F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"))
    return features.join(totals, "feature", "left").join(drift, "feature", "left").na.fill(0, ["rows_before", "rows_after", "new_values"])


def domain_repairs(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every ledger row with ``reasons`` why its score or decision is refused, and both as they should be.

    A score must lie in 0 to 1 and a decision must be one of the three stored words. A refused score is
    replaced by the rules' score. Rows in order have no reasons and keep their values.
    """
    score, decision = F.col("score"), F.col("decision")
    bad_score = F.coalesce(F.isnan(score) | (score < 0) | (score > 1), F.lit(True)) | score.isNull()
    bad_decision = ~F.coalesce(decision.isin(REJECT, REVIEW, ACCEPT), F.lit(False))
    reasons = F.filter(F.array(F.when(bad_decision, "decision"), F.when(bad_score, "score")), lambda r: r.isNotNull())
    rows = enrich_transactions(tx.withColumn("reasons", reasons).withColumnRenamed("score", "_stored"), profiles)
    scored = score_rules(build_features(rows)).withColumn(
        "new_score", F.when(F.array_contains("reasons", "score"), F.col("score")).otherwise(F.col("_stored"))
    )
    new_decision = F.when(F.size("reasons") > 0, decide_expr(F.col("new_score"))).otherwise(decision)
    return scored.withColumn("score", F.col("_stored")).withColumn("new_decision", new_decision).select(
        *tx.columns, "reasons", "new_score", "new_decision"
    )


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column, from one scan counted per value first."""
    def comparable(column: str, kind: str) -> Column:
        c = F.col(f"`{column}`")
        return (c + F.lit(0.0) if kind in ("double", "float") else c).cast("string")  # -0.0 + 0.0 is 0.0

    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), comparable(c, k).alias("value")) for i, (c, k) in enumerate(df.dtypes, 1)]))
    counts = df.select(cells.alias("_c")).groupBy("_c.position", "_c.value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, df.columns))).alias("_i", "column_name"))
    return names.withColumn("position", F.col("_i") + 1).join(found, "position", "left").na.fill(0, ["row_count", "nulls", "distinct_values"]).select(
        F.lit(name).alias("view_name"), "column_name", "position", "row_count", "nulls", "distinct_values"
    )

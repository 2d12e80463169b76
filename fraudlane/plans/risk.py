"""Fraud analysis over the stored tables: outliers, travel, shared addresses, losses, drift, tracing and repairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlane.config import tune, work_dir
from fraudlane.operators import messages as M
from fraudlane.operators import risk
from fraudlane.operators.feedback import labelled_transactions
from fraudlane.operators.history import history_at_transaction
from fraudlane.operators.model import DEFAULT_CUTOFF
from fraudlane.sources.sinks import write_table
from fraudlane.sources.tables import read_table

#: SQL names of the stored tables for analysts.
ANALYST_VIEWS = {"transactions": "tx_ledger", "customers": "client_profiles", "fraud_labels": "verdicts"}


def client_amount_outliers(spark: SparkSession, root: str, multiple: float = 3) -> DataFrame:
    """Stored transactions above a multiple of the client's median amount of the 30 days before."""
    return risk.amount_outliers(read_table(tune(spark), root, "tx_ledger"), multiple)


def impossible_travel(spark: SparkSession, root: str, within_s: int = 3600) -> DataFrame:
    """Stored transactions made in another country too soon after the client's previous one."""
    return risk.impossible_travel(read_table(tune(spark), root, "tx_ledger"), within_s)


def _all_transactions(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, name).select("client_id", "ip_address", "timestamp") for name in ("tx_ledger", "online_ledger")]
    return reduce(DataFrame.unionByName, tables)


def shared_ip_clients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients and transactions per address and day over both ledgers."""
    return risk.shared_addresses(_all_transactions(tune(spark), root))


def link_client_rings(spark: SparkSession, root: str, max_clients: int = 20) -> DataFrame:
    """Possible fraud rings: clients connected by addresses they shared on a day, over both ledgers."""
    return risk.client_rings(_all_transactions(tune(spark), root), max_clients)


def fraud_link_distance(spark: SparkSession, root: str, max_clients: int = 20, min_frauds: int = 3) -> DataFrame:
    """Fewest shared-address links from each client to a client with at least ``min_frauds`` confirmed frauds."""
    groups = risk.address_groups(_all_transactions(tune(spark), root), max_clients)
    judged = labelled_transactions(read_table(spark, root, "tx_ledger").select("tx_id", "client_id"), read_table(spark, root, "verdicts"))
    frauds = judged.groupBy("client_id").agg(F.count_if("label").alias("frauds"))
    return risk.link_distances(groups, frauds.where(F.col("frauds") >= min_frauds))


def client_history_at_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Each stored transaction's client history as it was known at that moment, so that models learn nothing from later."""
    tables = [read_table(tune(spark), root, name) for name in ("tx_ledger", "client_profiles", "verdicts")]
    return history_at_transaction(*tables)


def fraud_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud accepted, reviewed and rejected, and honest spending rejected, per day and currency."""
    return risk.fraud_losses(read_table(tune(spark), root, "tx_ledger"), read_table(spark, root, "verdicts"))


def feature_drift_report(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Shift of every model input since the training period."""
    return risk.feature_drift(read_table(tune(spark), root, "tx_ledger"), read_table(spark, root, "client_profiles"), cutoff)


def repair_ledger_domains(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rescore and redecide stored transactions whose score or decision is not a documented value.

    Writes the whole ledger with the repairs to ``<out>/tx_ledger.parquet``, a new table, and returns the repaired rows.
    """
    ledger = read_table(tune(spark), root, "tx_ledger")
    rows = risk.domain_repairs(ledger, read_table(spark, root, "client_profiles"))
    repaired = rows.withColumns({"score": F.col("new_score"), "decision": F.col("new_decision")}).select(ledger.columns)
    write_table(repaired, f"{out_dir or work_dir(spark, 'repaired')}/tx_ledger.parquet", mode="errorifexists")
    return rows.where(F.size("reasons") > 0).select("tx_id", "reasons", "new_score", "new_decision")


def analyst_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the stored tables as the SQL views of ``ANALYST_VIEWS`` in the session."""
    found = {view: read_table(spark, root, table) for view, table in ANALYST_VIEWS.items()}
    for view, df in found.items():
        df.createOrReplaceTempView(view)
    return found


def profile_analyst_views(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the analysts' views."""
    views = analyst_views(tune(spark), root)
    return reduce(DataFrame.unionByName, [risk.column_profile(df, view) for view, df in views.items()])


def trace_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Where each transaction was seen: topic, ledger, predictions and verdicts, and what went wrong.

    Every source is narrowed to its id and a count, so one aggregation with map-side combine meets them all.
    """
    tune(spark)
    tx_id = F.lower("tx_id").alias("tx_id")
    ledger = read_table(spark, root, "tx_ledger").groupBy(tx_id).agg(F.count("score").alias("scored"))
    predictions = read_table(spark, root, "prediction_log").select(tx_id, "model_version").distinct()
    seen = [
        M.valid_transactions(read_table(spark, root, "tx_messages")).select(tx_id, F.lit(1).alias("messages")),
        ledger.select("tx_id", F.lit(1).alias("stored"), "scored"),
        predictions.groupBy("tx_id").agg(F.count("model_version").alias("versions"), F.lit(1).alias("predicted")),
        read_table(spark, root, "verdicts").select(tx_id, F.lit(1).alias("verdicts")),
        M.decode_verdicts(read_table(spark, root, "verdict_feed")).where("valid").select(tx_id, F.lit(1).alias("verdict_messages")),
    ]
    counts = ["messages", "stored", "scored", "versions", "predicted", "verdicts", "verdict_messages"]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), seen).where(F.col("tx_id").isNotNull())
    found = every.groupBy("tx_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    stored = F.col("stored") > 0
    problem = (
        F.when(~stored & (F.col("messages") > 0), "not_stored").when(~stored, "unknown")
        .when((F.col("scored") > 0) & (F.col("predicted") == 0), "not_predicted")
    )
    return found.select("tx_id", "messages", stored.alias("stored"), "versions", "verdicts", "verdict_messages", problem.alias("problem"))


CLIENT_AMOUNT_OUTLIERS_SQL = """
WITH t AS (
  SELECT tx_id, client_id, currency, amount, CAST("timestamp" AS DATE) AS day
  FROM tx_ledger WHERE "timestamp" IS NOT NULL AND amount > 0
), history AS (
  SELECT t.tx_id, h.amount, row_number() OVER (PARTITION BY t.tx_id ORDER BY h.amount) AS r, count(*) OVER (PARTITION BY t.tx_id) AS n
  FROM t JOIN t h ON h.client_id = t.client_id AND h.currency = t.currency AND h.day < t.day AND h.day >= t.day - 30
), median AS (
  SELECT tx_id, CAST((max(amount) + min(amount)) / 2.0 AS DECIMAL(13, 3)) AS median_amount, max(n) AS history
  FROM history WHERE r IN ((n + 1) // 2, n // 2 + 1) GROUP BY tx_id
)
SELECT t.tx_id, client_id, currency, amount, median_amount, history
FROM t JOIN median USING (tx_id) WHERE amount > 3 * median_amount
"""

IMPOSSIBLE_TRAVEL_SQL = """
WITH t AS (
  SELECT tx_id, client_id, country, "timestamp" AS ts,
    lag(tx_id) OVER w AS previous_tx_id, lag(country) OVER w AS previous_country, lag("timestamp") OVER w AS previous_ts
  FROM tx_ledger WHERE "timestamp" IS NOT NULL AND country IS NOT NULL
  WINDOW w AS (PARTITION BY client_id ORDER BY "timestamp", tx_id)
)
SELECT tx_id, client_id, country, previous_tx_id, previous_country, (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS gap_s
FROM t WHERE country <> previous_country AND epoch_us(ts) - epoch_us(previous_ts) < 3600000000
"""

SHARED_IP_CLIENTS_SQL = """
SELECT lower(trim(ip_address, ' ')) AS ip_address, CAST("timestamp" AS DATE) AS day,
  count(DISTINCT client_id) AS clients, count(*) AS transactions
FROM (SELECT client_id, ip_address, "timestamp" FROM tx_ledger UNION ALL SELECT client_id, ip_address, "timestamp" FROM online_ledger)
WHERE trim(ip_address, ' ') <> '' GROUP BY 1, 2
"""

LINK_CLIENT_RINGS_SQL = """
WITH RECURSIVE seen AS (
  SELECT DISTINCT lower(trim(ip_address, ' ')) AS ip, CAST("timestamp" AS DATE) AS day, client_id
  FROM (SELECT client_id, ip_address, "timestamp" FROM tx_ledger UNION ALL SELECT client_id, ip_address, "timestamp" FROM online_ledger)
  WHERE trim(ip_address, ' ') <> '' AND "timestamp" IS NOT NULL AND client_id IS NOT NULL
), shared AS (
  SELECT * FROM seen WHERE (ip, day) IN (SELECT (ip, day) FROM seen GROUP BY ip, day HAVING count(*) BETWEEN 2 AND 20)
), links AS (
  SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM shared a JOIN shared b USING (ip, day)
), reach AS (
  SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS client_id, min(b) AS ring_id, count(*) AS ring_clients FROM reach GROUP BY a
"""

FRAUD_LINK_DISTANCE_SQL = """
WITH RECURSIVE seen AS (
  SELECT DISTINCT lower(trim(ip_address, ' ')) AS ip, CAST("timestamp" AS DATE) AS day, client_id
  FROM (SELECT client_id, ip_address, "timestamp" FROM tx_ledger UNION ALL SELECT client_id, ip_address, "timestamp" FROM online_ledger)
  WHERE trim(ip_address, ' ') <> '' AND "timestamp" IS NOT NULL
), shared AS (
  SELECT * FROM seen WHERE (ip, day) IN (SELECT (ip, day) FROM seen GROUP BY ip, day HAVING count(*) BETWEEN 2 AND 20)
), links AS (
  SELECT DISTINCT a.client_id AS a, b.client_id AS b FROM shared a JOIN shared b USING (ip, day) WHERE a.client_id <> b.client_id
), current AS (
  SELECT tx_id, is_fraud FROM verdicts WHERE tx_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) = 1
), fraudsters AS (
  SELECT client_id FROM tx_ledger JOIN current c USING (tx_id) WHERE c.is_fraud GROUP BY client_id HAVING count(*) >= 3
), reach AS (
  SELECT client_id, client_id AS nearest, 0 AS hops FROM fraudsters
  UNION SELECT links.b, nearest, hops + 1 FROM reach JOIN links ON links.a = reach.client_id WHERE hops < 15
)
SELECT client_id, hops, nearest FROM reach QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest) = 1
"""

CLIENT_HISTORY_AT_TRANSACTION_SQL = """
WITH t AS (
  SELECT tx_id, client_id, "timestamp" AS ts, CASE WHEN NOT isnan(score) THEN score END AS score FROM tx_ledger WHERE "timestamp" IS NOT NULL
), past AS (
  SELECT t.tx_id, count(*) AS earlier, avg(e.score) AS mean_score FROM t JOIN t e ON e.client_id = t.client_id AND e.ts < t.ts GROUP BY t.tx_id
), judged AS (
  SELECT t.tx_id, e.tx_id AS earlier_id, arg_max(v.is_fraud, (v.labeled_at, v.id)) AS fraud
  FROM t JOIN t e ON e.client_id = t.client_id AND e.ts < t.ts JOIN verdicts v ON v.tx_id = e.tx_id AND v.labeled_at <= t.ts GROUP BY 1, 2
), frauds AS (SELECT tx_id, count(*) FILTER (fraud) AS frauds FROM judged GROUP BY tx_id)
SELECT t.tx_id, t.client_id, coalesce(earlier, 0) AS earlier, coalesce(fraud_history, 0) + coalesce(frauds, 0) AS fraud_history,
  coalesce(mean_score, risk_score) AS risk_score
FROM t LEFT JOIN past USING (tx_id) LEFT JOIN frauds USING (tx_id) LEFT JOIN client_profiles p ON p.client_id = t.client_id
"""

FRAUD_LOSS_REPORT_SQL = """
WITH current AS (
  SELECT tx_id, is_fraud FROM verdicts WHERE tx_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) = 1
)
SELECT CAST("timestamp" AS DATE) AS day, currency, count(*) AS judged, count(*) FILTER (c.is_fraud) AS frauds,
  coalesce(sum(amount) FILTER (c.is_fraud AND decision = 'ACCEPTER'), 0) AS lost_amount,
  coalesce(sum(amount) FILTER (c.is_fraud AND decision = 'REJETER'), 0) AS stopped_amount,
  coalesce(sum(amount) FILTER (c.is_fraud AND coalesce(decision, '') NOT IN ('ACCEPTER', 'REJETER')), 0) AS reviewed_amount,
  coalesce(sum(amount) FILTER (NOT c.is_fraud AND decision = 'REJETER'), 0) AS blocked_amount
FROM tx_ledger t JOIN current c ON c.tx_id = t.tx_id GROUP BY 1, 2
"""

FEATURE_DRIFT_REPORT_SQL = """
WITH t AS (
  SELECT t.*, "timestamp" >= TIMESTAMPTZ '2025-09-22 00:00:00+00' AS later, country_declared, credit_limit, fraud_history
  FROM tx_ledger t LEFT JOIN client_profiles USING (client_id) WHERE "timestamp" IS NOT NULL
), v AS (
  SELECT later, unnest([
    {'f': 'currency', 'v': currency}, {'f': 'country', 'v': country}, {'f': 'merchant_cat', 'v': merchant_cat},
    {'f': 'high_amount', 'v': CAST(coalesce(amount >= 2000, false) AS VARCHAR)},
    {'f': 'risky_country', 'v': CAST(coalesce(country IN ('RU', 'CN', 'NG'), false) AS VARCHAR)},
    {'f': 'risky_merchant', 'v': CAST(coalesce(merchant_cat = 'casino', false) AS VARCHAR)},
    {'f': 'foreign_country', 'v': CAST(coalesce(country <> country_declared, false) AS VARCHAR)},
    {'f': 'over_limit', 'v': CAST(coalesce(amount > credit_limit, false) AS VARCHAR)},
    {'f': 'prior_fraud', 'v': CAST(coalesce(fraud_history > 0, false) AS VARCHAR)}
  ]) AS x FROM t
), c AS (
  SELECT x.f AS feature, x.v AS value, count(*) FILTER (NOT later) AS b, count(*) FILTER (later) AS a FROM v GROUP BY 1, 2
), s AS (
  SELECT *, sum(b) OVER (PARTITION BY feature) AS rb, sum(a) OVER (PARTITION BY feature) AS ra FROM c
)
SELECT feature, CAST(max(rb) AS BIGINT) AS rows_before, CAST(max(ra) AS BIGINT) AS rows_after,
  count(*) FILTER (b = 0) AS new_values, sum(abs(b / rb - a / ra)) / 2 AS drift
FROM s GROUP BY feature
"""

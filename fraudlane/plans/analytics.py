"""Analyst queries over the stored ledger, profiles and verdicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlane.config import tune
from fraudlane.functions.expressions import decide_expr, is_number
from fraudlane.operators.constraints import check_foreign_key, check_primary_key, count_rows
from fraudlane.operators.feedback import latest_verdicts
from fraudlane.operators.scoring import flag_suspicious
from fraudlane.operators.velocity import trailing_velocity
from fraudlane.sources.tables import read_table


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_ledger")


def count_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """``SELECT COUNT(*)`` of the ledger (answered from Parquet footers where possible)."""
    tune(spark)
    return count_rows(_ledger(spark, root))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated keys of the ledger, the profiles and the verdicts."""
    tune(spark)
    checks = [
        check_primary_key(_ledger(spark, root), "tx_id", "tx_ledger"),
        check_primary_key(read_table(spark, root, "client_profiles"), "client_id", "client_profiles"),
        check_primary_key(read_table(spark, root, "verdicts"), "id", "verdicts"),
    ]
    return reduce(DataFrame.unionByName, checks)


def verdict_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Each stored verdict and whether its transaction is missing from the ledger."""
    tune(spark)
    v = read_table(spark, root, "verdicts").select("id", "tx_id")
    return check_foreign_key(v, _ledger(spark, root), "tx_id").select("id", "tx_id", "orphan")


def filter_transactions(df: DataFrame, client_id=None, time_range=None, decision=None, score_range=None) -> DataFrame:
    """Ledger rows by client, half-open event-time range, decision and half-open score range.

    Each condition is a plain comparison, so Parquet receives it as a pushed
    filter (row groups are skipped on min/max statistics). A null or NaN in
    a filtered column never matches.
    """
    conds: list[Column] = []
    if client_id is not None:
        conds.append(F.col("client_id") == F.lit(client_id))
    if time_range is not None:
        lo, hi = time_range
        if lo is not None:
            conds.append(F.col("timestamp") >= F.lit(lo).cast("timestamp"))
        if hi is not None:
            conds.append(F.col("timestamp") < F.lit(hi).cast("timestamp"))
    if decision is not None:
        conds.append(F.col("decision") == F.lit(decision))
    if score_range is not None:
        lo, hi = score_range
        conds.append(~F.isnan("score"))
        if lo is not None:
            conds.append(F.col("score") >= F.lit(lo))
        if hi is not None:
            conds.append(F.col("score") < F.lit(hi))
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def filter_ledger(spark: SparkSession, root: str, client_id="C0000000001", time_range=("2025-09-08", "2025-09-15"),
                  decision=None, score_range=(0.3, 1.0)) -> DataFrame:
    """Stored transactions of one client, one week and a score band (all optional)."""
    tune(spark)
    return filter_transactions(_ledger(spark, root), client_id, time_range, decision, score_range)


def flag_suspicious_job(spark: SparkSession, root: str) -> DataFrame:
    """The suspicious-traffic signals of each stored transaction."""
    tune(spark)
    return flag_suspicious(_ledger(spark, root)).select("tx_id", "high_amount", "risky_country", "risky_merchant", "is_suspicious")


def decision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, clients, exact amount and mean score per day, decision and currency."""
    tune(spark)
    t = _ledger(spark, root)
    return t.groupBy(F.to_date("timestamp").alias("day"), "decision", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.avg(F.when(is_number(F.col("score")), F.col("score"))).alias("mean_score"),
    )


def traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Suspicious share and amount range per country, merchant category and currency."""
    tune(spark)
    t = flag_suspicious(_ledger(spark, root))
    return t.groupBy("country", "merchant_cat", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_suspicious").alias("suspicious"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ).withColumn("suspicious_share", F.col("suspicious") / F.col("transactions")).select(
        "country", "merchant_cat", "currency", "transactions", "suspicious", "suspicious_share", "min_amount", "max_amount"
    )


def over_limit_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stored transactions above the client's credit limit (nominal amounts)."""
    tune(spark)
    t = _ledger(spark, root).select("tx_id", "client_id", "amount")
    p = read_table(spark, root, "client_profiles").select("client_id", "credit_limit").where(F.col("credit_limit").isNotNull())
    j = t.join(p, "client_id", "inner").where(F.col("amount") > F.col("credit_limit"))
    return j.select("tx_id", "client_id", "amount", "credit_limit", (F.col("amount") - F.col("credit_limit")).cast("decimal(13,2)").alias("excess"))


def foreign_spend_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Spending outside the declared country, per client and currency."""
    tune(spark)
    t = _ledger(spark, root).select("client_id", "currency", "country", "amount")
    p = read_table(spark, root, "client_profiles").select("client_id", "country_declared")
    j = t.join(p, "client_id", "inner").where(
        F.col("country").isNotNull() & F.col("country_declared").isNotNull() & (F.col("country") != F.col("country_declared"))
    )
    return j.groupBy("client_id", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.count_distinct("country").alias("countries"),
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_col: str, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with ``rank`` 1..k.

    Two passes so that no task sorts a whole group: first the top ``k`` within
    each (group, hash bucket of ``salt_col``), then the top ``k`` of those at
    most ``k x salt_buckets`` survivors per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def top_clients_by_volume(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per currency, the ``k`` clients with the most stored transactions."""
    tune(spark)
    t = _ledger(spark, root)
    per = t.groupBy("currency", "client_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("decimal(22,2)").alias("total_amount")
    )
    totals = per.groupBy("currency").agg(F.sum("transactions").alias("_cur_total"))
    order = [F.col("transactions").desc(), F.col("total_amount").desc_nulls_last(), F.col("client_id").asc()]
    top = top_k_per_group(per, ["currency"], order, k, "client_id")
    return top.join(totals, "currency").select(
        "currency", F.col("rank").cast("int").alias("rank"), "client_id", "transactions", "total_amount",
        (F.col("transactions") / F.col("_cur_total")).alias("share"),
    )


def decision_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Stored decisions (NFC-normalised) against the current thresholds on the stored score.

    Rows are first counted per day, stored spelling and expected decision;
    only those few groups go through the Python NFC step, then are re-summed.
    """
    from fraudlane.functions.text import nfc

    tune(spark)
    t = _ledger(spark, root)
    pre = t.groupBy(F.to_date("timestamp").alias("day"), F.col("decision").alias("_raw"), decide_expr(F.col("score")).alias("expected")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return pre.withColumn("decision", nfc(F.col("_raw"))).groupBy("day", "decision", "expected").agg(
        F.sum("_n").cast("long").alias("rows")
    )


def approx_distinct_clients_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clients (HyperLogLog++, 1% standard error) and exact counts per day and currency."""
    tune(spark)
    t = _ledger(spark, root).where(F.col("timestamp").isNotNull())
    return t.groupBy(F.to_date("timestamp").alias("day"), "currency").agg(
        F.approx_count_distinct("client_id", rsd).alias("clients"), F.count(F.lit(1)).alias("transactions")
    )


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per currency and merchant category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``n / accuracy``), merged map-side, so a huge group costs no more memory.
    """
    tune(spark)
    t = _ledger(spark, root)
    qs = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.99], accuracy)
    out = t.groupBy("currency", "merchant_cat").agg(F.count(F.lit(1)).alias("count"), qs.alias("_q"))
    return out.select("currency", "merchant_cat", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def client_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per stored transaction, the client's count and amount in the trailing hour and day.

    The windows are ``(t - 1 h, t]`` and ``(t - 24 h, t]`` over the client's
    transactions in the same currency, the transaction itself and same-time
    transactions included; velocity like this is a standard fraud feature.
    Transactions without a time get null features. The work is split into
    client-hour buckets (see :mod:`fraudlane.operators.velocity`), so a very
    active client never lands in a single task.
    """
    tune(spark)
    t = _ledger(spark, root).select("tx_id", "client_id", "currency", "timestamp", "amount")
    return trailing_velocity(t, ["client_id", "currency"], "timestamp", "amount", "tx_id", {"last_1h": 1, "last_24h": 24})


# Reference SQL (DuckDB, over views named like the tables) stating what each query returns.

COUNT_LEDGER_ROWS_SQL = "SELECT count(*) AS rows FROM tx_ledger"

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'tx_ledger' AS table_name, tx_id AS key_value, count(*) AS occurrences FROM tx_ledger GROUP BY tx_id
HAVING tx_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'client_profiles', client_id, count(*) FROM client_profiles GROUP BY client_id HAVING client_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'verdicts', CAST(id AS VARCHAR), count(*) FROM verdicts GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

VERDICT_ORPHANS_SQL = """
SELECT v.id, v.tx_id, (v.tx_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tx_ledger t WHERE t.tx_id = v.tx_id)) AS orphan
FROM verdicts v
"""

FILTER_LEDGER_SQL = """
SELECT * FROM tx_ledger
WHERE client_id = 'C0000000001'
  AND "timestamp" >= TIMESTAMPTZ '2025-09-08 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-09-15 00:00:00+00'
  AND lower(CAST(score AS VARCHAR)) <> 'nan' AND score >= 0.3 AND score < 1.0
"""

FLAG_SUSPICIOUS_SQL = """
SELECT tx_id,
       coalesce(amount >= 2000, false) AS high_amount,
       coalesce(country IN ('RU', 'CN', 'NG'), false) AS risky_country,
       coalesce(merchant_cat = 'casino', false) AS risky_merchant,
       coalesce(amount >= 2000, false) AND coalesce(country IN ('RU', 'CN', 'NG'), false)
           AND coalesce(merchant_cat = 'casino', false) AS is_suspicious
FROM tx_ledger
"""

DECISION_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, decision, currency,
       count(*) AS transactions, count(DISTINCT client_id) AS clients, sum(amount) AS total_amount,
       avg(score) FILTER (WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan') AS mean_score
FROM tx_ledger GROUP BY ALL
"""

TRAFFIC_PROFILE_SQL = """
SELECT country, merchant_cat, currency, count(*) AS transactions,
       count(*) FILTER (WHERE amount >= 2000 AND country IN ('RU', 'CN', 'NG') AND merchant_cat = 'casino') AS suspicious,
       count(*) FILTER (WHERE amount >= 2000 AND country IN ('RU', 'CN', 'NG') AND merchant_cat = 'casino') / count(*) AS suspicious_share,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM tx_ledger GROUP BY ALL
"""

OVER_LIMIT_TRANSACTIONS_SQL = """
SELECT t.tx_id, t.client_id, t.amount, p.credit_limit, t.amount - p.credit_limit AS excess
FROM tx_ledger t JOIN client_profiles p ON t.client_id = p.client_id
WHERE p.credit_limit IS NOT NULL AND t.amount > p.credit_limit
"""

FOREIGN_SPEND_BY_CLIENT_SQL = """
SELECT t.client_id, t.currency, count(*) AS transactions, sum(t.amount) AS total_amount, count(DISTINCT t.country) AS countries
FROM tx_ledger t JOIN client_profiles p ON t.client_id = p.client_id
WHERE t.country IS NOT NULL AND p.country_declared IS NOT NULL AND t.country <> p.country_declared
GROUP BY ALL
"""

TOP_CLIENTS_BY_VOLUME_SQL = """
WITH per AS (
  SELECT currency, client_id, count(*) AS transactions, sum(amount) AS total_amount FROM tx_ledger GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY transactions DESC, total_amount DESC NULLS LAST, client_id) AS rank,
         transactions / sum(transactions) OVER (PARTITION BY currency) AS share
  FROM per)
SELECT currency, CAST(rank AS INTEGER) AS rank, client_id, transactions, total_amount, share FROM ranked WHERE rank <= 20
"""

DECISION_CONSISTENCY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, nfc_normalize(decision) AS decision,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score >= 0.7 THEN 'REJETER'
            WHEN score >= 0.3 THEN 'VÉRIFIER' ELSE 'ACCEPTER' END AS expected,
       count(*) AS rows
FROM tx_ledger GROUP BY ALL
"""

APPROX_DISTINCT_CLIENTS_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, currency, count(DISTINCT client_id) AS clients, count(*) AS transactions
FROM tx_ledger WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

CLIENT_VELOCITY_FEATURES_SQL = """
WITH t AS (
  SELECT tx_id, client_id, currency, "timestamp", amount, epoch_us("timestamp") AS us FROM tx_ledger
)
SELECT tx_id, client_id, currency, "timestamp", amount,
  CASE WHEN us IS NOT NULL THEN count(*) OVER h END AS last_1h_count,
  CASE WHEN us IS NOT NULL THEN sum(amount) OVER h END AS last_1h_amount,
  CASE WHEN us IS NOT NULL THEN count(*) OVER d END AS last_24h_count,
  CASE WHEN us IS NOT NULL THEN sum(amount) OVER d END AS last_24h_amount
FROM t
WINDOW h AS (PARTITION BY client_id, currency ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       d AS (PARTITION BY client_id, currency ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

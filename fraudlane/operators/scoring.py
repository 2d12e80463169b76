"""Enrichment, rule features, rule scores and decisions.

All of it is row-local except the profile join. The profile table is a
dimension: Spark broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise falls back to a
sort-merge join whose hot client keys AQE splits (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.config import HIGH_AMOUNT, REJECT_AT, REVIEW_AT, RISKY_COUNTRIES, RISKY_MERCHANT, RULE_WEIGHTS
from fraudlane.functions.expressions import decide_expr

PROFILE_ATTRIBUTES = ["credit_limit", "account_age_days", "fraud_history", "country_declared", "risk_score"]


def enrich_transactions(tx: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of transactions to profiles on the exact ``client_id``.

    Unknown clients keep their rows with null attributes and
    ``customer_known = false``; the row count never changes because
    ``client_id`` is the profile key.
    """
    side = profiles.select("client_id", *PROFILE_ATTRIBUTES, F.lit(True).alias("customer_known"))
    out = tx.join(side, on="client_id", how="left")
    return out.withColumn("customer_known", F.coalesce(F.col("customer_known"), F.lit(False)))


def flag_suspicious(df: DataFrame) -> DataFrame:
    """The suspicious-traffic signals; a null input makes a flag false."""
    high = F.coalesce(F.col("amount") >= F.lit(HIGH_AMOUNT), F.lit(False))
    country = F.coalesce(F.col("country").isin(RISKY_COUNTRIES), F.lit(False))
    merchant = F.coalesce(F.col("merchant_cat") == F.lit(RISKY_MERCHANT), F.lit(False))
    return df.withColumns(
        {
            "high_amount": high,
            "risky_country": country,
            "risky_merchant": merchant,
            "is_suspicious": high & country & merchant,
        }
    )


FEATURE_COLUMNS = [
    "high_amount",
    "risky_country",
    "risky_merchant",
    "foreign_country",
    "over_limit",
    "prior_fraud",
    "log_amount",
    "account_age",
]


def build_features(enriched: DataFrame) -> DataFrame:
    """Model and rule features of enriched transactions."""
    df = flag_suspicious(enriched)
    return df.withColumns(
        {
            "foreign_country": F.coalesce(F.col("country") != F.col("country_declared"), F.lit(False)),
            "over_limit": F.coalesce(F.col("amount") > F.col("credit_limit"), F.lit(False)),
            "prior_fraud": F.coalesce(F.col("fraud_history") > F.lit(0), F.lit(False)),
            "log_amount": F.log1p(F.abs(F.col("amount").cast("double"))),
            "account_age": F.coalesce(F.col("account_age_days"), F.lit(0)),
        }
    )


def score_rules(features: DataFrame, weights: dict[str, int] | None = None) -> DataFrame:
    """Rule score: integer points of the true flags divided once by 100."""
    weights = weights or RULE_WEIGHTS
    points = sum(F.when(F.col(name), F.lit(w)).otherwise(F.lit(0)) for name, w in weights.items())
    return features.withColumn("score", points / F.lit(100.0))


def decide(df: DataFrame, review_at: float = REVIEW_AT, reject_at: float = REJECT_AT) -> DataFrame:
    """Accept, review or reject from ``score``; null or NaN scores give null."""
    return df.withColumn("decision", decide_expr(F.col("score"), review_at, reject_at))

"""Session settings and shared constants.

Every job pins the session time zone to UTC: all stored times are UTC and the
naive timestamps in raw messages are defined as UTC.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Ledger decisions, as stored: reject, review, accept.
REJECT = "REJETER"
REVIEW = "VÉRIFIER"
ACCEPT = "ACCEPTER"

# Score thresholds for the decision (each inclusive).
REVIEW_AT = 0.30
REJECT_AT = 0.70

# Rule weights in points out of 100.
RULE_WEIGHTS = {
    "high_amount": 25,
    "risky_country": 25,
    "risky_merchant": 25,
    "foreign_country": 10,
    "over_limit": 10,
    "prior_fraud": 5,
}

# Signals of the suspicious traffic profile.
HIGH_AMOUNT = 2000
RISKY_COUNTRIES = ["RU", "CN", "NG"]
RISKY_MERCHANT = "casino"

# Column defaults of the ledger, profile and verdict tables.
DEFAULT_CURRENCY = "EUR"
PROFILE_DEFAULTS = {
    "credit_limit": "5000.00",
    "account_age_days": 0,
    "fraud_history": 0,
    "risk_score": 0.0,
}

# Maximum lengths (in characters) of the ledger's text columns, in column order.
LEDGER_LENGTHS = [
    ("client_id", 50),
    ("currency", 3),
    ("country", 2),
    ("merchant_cat", 50),
    ("ip_address", 45),
]

# Topic names.
TOPIC_RAW = "transactions-raw"
TOPIC_ENRICHED = "transactions-enriched"
TOPIC_PREDICTIONS = "predictions"
TOPIC_LABELS = "fraud-labels"
TOPIC_ALERTS = "alerts"

# A batch of up to this many keys looks them up by a filter that reaches the Parquet files.
PUSHED_KEYS = 500

# Rule-based scorer's model version in prediction messages.
RULES_VERSION = "rules-v1"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and naive timestamps depend on it)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs with Python steps (pandas UDFs, stateful streaming functions) run
    package code on the executors. When the package is not installed there,
    a zip of it is added once per application with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="fraudlane-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "fraudlane"), "zip", os.path.dirname(pkg_dir), "fraudlane")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def tune(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC, AQE with skew splitting, package on the workers."""
    use_utc(spark)
    ship_package(spark)
    for key, value in (
        ("spark.sql.adaptive.enabled", "true"),
        ("spark.sql.adaptive.coalescePartitions.enabled", "true"),
        ("spark.sql.adaptive.skewJoin.enabled", "true"),
        # Longer lists of values reach Parquet only as their smallest and largest, which no random id lies outside of.
        ("spark.sql.parquet.pushdown.inFilterThreshold", str(PUSHED_KEYS)),
    ):
        spark.conf.set(key, value)
    return spark


def _private_folder(spark: SparkSession) -> str:
    """A temporary folder, which only a session in one process can share with its executors."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    return tempfile.mkdtemp(prefix="fraudlane-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    On a cluster that setting must name a shared file system. Only when the
    session has none (local use and tests) is a private temp folder set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or _private_folder(spark))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; on a cluster it must be a shared
    file system. A private folder under the system temp dir is set only when the
    session has none (local use and tests).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        spark.sparkContext.setCheckpointDir(_private_folder(spark))
        base = spark.sparkContext.getCheckpointDir()
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")

"""Copies of the stored tables for people who must not see personal identifiers."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from fraudlane.config import tune, work_dir
from fraudlane.operators.pseudonyms import keyed_hash, with_references
from fraudlane.sources.sinks import write_table
from fraudlane.sources.tables import read_table

#: Identifying columns: the kind of thing that each names, and the name of its reference.
IDENTIFIERS = {
    "tx_id": ("transaction", "tx_ref"),
    "client_id": ("client", "client_ref"),
    "ip_address": ("address", "ip_ref"),
    "labeled_by": ("reviewer", "reviewer_ref"),
}


def share_pseudonymised_tables(spark: SparkSession, root: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy ledger, profiles and verdicts with references in place of personal identifiers; return the copied ledger.

    References are keyed hashes, so the copies join as the originals do, and only who knows ``secret`` can tell
    whose a reference is. Pass the same secret to extend earlier copies; without one, a new one is drawn and forgotten.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "shared")
    hashed = keyed_hash(spark, secret.encode() if secret else secrets.token_bytes(32))
    for name in ("tx_ledger", "client_profiles", "verdicts"):
        write_table(with_references(read_table(spark, root, name), hashed, IDENTIFIERS), f"{out}/{name}.parquet", mode="errorifexists")
    return spark.read.parquet(f"{out}/tx_ledger.parquet")

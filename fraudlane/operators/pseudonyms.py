"""References that stand in for personal identifiers in shared tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_hash(spark: SparkSession, secret: bytes):
    """HMAC-SHA256 under ``secret`` as a function of a binary column, in lower-case hex.

    The key is read from a one-row table, so that it appears in no query plan, which Spark writes to its logs.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    pads = [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))]
    table = spark.createDataFrame(pads, "inner_pad binary, outer_pad binary")
    inner, outer = table.select("inner_pad").scalar(), table.select("outer_pad").scalar()
    return lambda text: F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def with_references(df: DataFrame, hashed, kinds: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with a reference in place of each column of ``kinds``, ``column -> (kind, new name)``; references come first.

    Equal texts of one kind get equal references in every table, null stays null.
    """
    def reference(column: str, kind: str) -> Column:
        return hashed(F.concat(F.lit(f"{kind}:"), F.col(column)).cast("binary"))

    references = [reference(c, kinds[c][0]).alias(kinds[c][1]) for c in df.columns if c in kinds]
    return df.select(*references, *[c for c in df.columns if c not in kinds])

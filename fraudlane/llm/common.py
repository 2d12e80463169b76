"""Helpers shared by the text operators: folds, bounded samples and shared models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Fold of a row from the CRC-32 of its key's text: the same at every scale and on every run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def row_key(id_col: str, text_col: str) -> Column:
    """Key of a row by its id and text, for tables whose ids may be missing or repeated. Missing ids sort last."""
    key = F.col(id_col)
    return F.struct(key.isNull().alias("unnamed"), key.alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def sample_at_most(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of the key, so a rerun takes the same rows."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) < int((1 << 30) * (rows / total)))


def share(spark: SparkSession, value):
    """Broadcast a model whose size its own parameters bound."""
    return spark.sparkContext.broadcast(value)

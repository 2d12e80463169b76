"""Column defaults for rows that omit columns (the tables' DEFAULT clauses)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.config import PROFILE_DEFAULTS
from fraudlane.sources.tables import PROFILE_SCHEMA


def with_profile_defaults(batch: DataFrame, now=None) -> DataFrame:
    """Add omitted profile columns with their defaults; present columns are kept.

    ``created_at`` defaults to ``now`` (the load time when not given).
    """
    present = set(batch.columns)
    out = batch
    for field in PROFILE_SCHEMA.fields:
        if field.name in present:
            out = out.withColumn(field.name, F.col(field.name).cast(field.dataType))
            continue
        if field.name in PROFILE_DEFAULTS:
            value = F.lit(PROFILE_DEFAULTS[field.name]).cast(field.dataType)
        elif field.name == "created_at":
            value = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
        else:
            value = F.lit(None).cast(field.dataType)
        out = out.withColumn(field.name, value)
    return out.select([f.name for f in PROFILE_SCHEMA.fields])

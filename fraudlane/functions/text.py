"""Text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; nulls stay null).

    Apply it after aggregating, on distinct values only: a column like
    ``decision`` has a handful of spellings however many rows carry them.
    """
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)

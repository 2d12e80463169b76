"""Trailing-window velocity features: count and amount of a key's rows in ``(t - L, t]``.

A window partitioned by client alone would sort a hot client's whole history
in one task. Here every row falls in a fixed time bucket of width ``B`` and
each window length is a whole number ``k`` of buckets, ``L = k * B``. With
``run_b(x)`` the rows of bucket ``b`` at or before ``x``, a row at time ``t``
in bucket ``h`` sees

    run_h(t) + total(h-1) + ... + total(h-k) - run_{h-k}(t - L)

rows in its window. The running part is a window over one key-bucket; the
totals come from the small per-bucket table (one row per key and bucket, a
window over at most the buckets a key spans); ``run_{h-k}(t - L)`` is read
off a query point placed in bucket ``h-k``. Every group is one key's bucket,
so no task holds more than one key-hour, and the result is exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def trailing_velocity(
    df: DataFrame,
    key: list[str],
    ts: str,
    amount: str,
    row_id: str,
    windows: dict[str, int],
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``<name>_count`` and ``<name>_amount`` for each ``name -> length in buckets``.

    ``row_id`` must be unique and non-null. Rows with a null key part or time
    get null features. The window includes the row itself and every row of
    the key at the same time.
    """
    t = F.unix_micros(F.col(ts))
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key] + [t.isNotNull()])
    cols = df.columns
    base = df.where(known).select(
        *key, row_id, t.alias("_t"), F.col(amount).cast("decimal(38,2)").alias("_amt"), F.struct(*cols).alias("_row")
    )
    bucket = F.floor(F.col("_t") / F.lit(bucket_micros)).cast("long")

    real = base.select(*key, row_id, "_t", "_amt", "_row", bucket.alias("_b"))
    upto = Window.partitionBy(*key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # run_h(t) of every row: a window over its own key-bucket.
    own_run = real.select(
        *key, row_id, "_b", "_row", F.count(F.lit(1)).over(upto).alias("_n"), F.sum("_amt").over(upto).alias("_s")
    )
    # run_{h-k}(t - L): query points (weight 0) among the narrow rows (weight 1) of bucket h-k.
    counted = real.select(*key, "_t", "_amt", "_b", F.lit(1).alias("_ind"), F.lit(None).cast(base.schema[row_id].dataType).alias(row_id),
                          F.lit(None).cast("string").alias("_w"))
    points = [
        base.select(
            *key,
            (F.col("_t") - F.lit(k * bucket_micros)).alias("_t"),
            F.lit(0).cast("decimal(38,2)").alias("_amt"),
            F.floor((F.col("_t") - F.lit(k * bucket_micros)) / F.lit(bucket_micros)).cast("long").alias("_b"),
            F.lit(0).alias("_ind"),
            F.col(row_id),
            F.lit(name).alias("_w"),
        )
        for name, k in windows.items()
    ]
    tagged = reduce(DataFrame.unionByName, points, counted)
    run = tagged.select(
        row_id, "_w", "_ind",
        F.sum("_ind").over(upto).alias("_n"),
        F.sum(F.col("_amt") * F.col("_ind")).over(upto).alias("_s"),
    ).where(F.col("_ind") == 0)

    totals = real.groupBy(*key, "_b").agg(F.count(F.lit(1)).alias("_bn"), F.sum("_amt").alias("_bs"))
    prior_cols = []
    for name, k in windows.items():
        w = Window.partitionBy(*key).orderBy("_b").rangeBetween(-k, -1)
        prior_cols += [
            F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias(f"_pn_{name}"),
            F.coalesce(F.sum("_bs").over(w), F.lit(0)).alias(f"_ps_{name}"),
        ]
    prior = totals.select(*key, "_b", *prior_cols)

    # run_{h-k}(t - L) of every window, one row per input row.
    starts = run.groupBy(row_id).agg(
        *[
            agg
            for name in windows
            for agg in (
                F.max(F.when(F.col("_w") == name, F.col("_n"))).alias(f"_qn_{name}"),
                F.max(F.when(F.col("_w") == name, F.col("_s"))).alias(f"_qs_{name}"),
            )
        ]
    )
    own = own_run.join(prior, [*key, "_b"]).join(starts, row_id)
    feature_cols = [
        col
        for name in windows
        for col in (
            (F.col("_n") + F.col(f"_pn_{name}") - F.col(f"_qn_{name}")).cast("long").alias(f"{name}_count"),
            (F.col("_s") + F.col(f"_ps_{name}") - F.col(f"_qs_{name}")).cast("decimal(38,2)").alias(f"{name}_amount"),
        )
    ]
    with_features = own.select(*[F.col("_row")[c].alias(c) for c in cols], *feature_cols)
    unknown = df.where(~known).select(
        *cols, *[F.lit(None).cast(f.dataType).alias(f.name) for f in with_features.schema.fields[len(cols):]]
    )
    return with_features.unionByName(unknown)

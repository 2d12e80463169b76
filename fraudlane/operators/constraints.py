"""Table constraints the Parquet store does not enforce, as ordinary queries:
row counts, primary keys, foreign keys, insert-if-absent and serial ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.config import PUSHED_KEYS, ensure_checkpoint_dir


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or occur more than once, with their counts.

    The count is a hash aggregate with map-side combine, so a hot key costs
    one partial count per task, not a shuffle of its rows.
    """
    k = F.col(key).cast("string")
    counts = df.groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table_name).alias("table_name"), "key_value", "occurrences"
    )


def earliest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending; ties by the later columns).

    Done as ``min(struct(order..., rest...))`` in a hash aggregate, which
    combines map-side and never sorts a whole key group in one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first")
    out = df.groupBy(*key).agg(packed)
    return out.select(*key, *[F.col("_first")[c].alias(c) for c in order + rest])


def null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the rows of ``incoming`` to append.

    Stored rows win; among incoming rows with the same key the first by
    ``order`` wins. Keys compare null-safely.
    """
    first = earliest_per_key(incoming, key, order or []) if order else incoming.dropDuplicates(key)
    stored = existing.select(*key).dropDuplicates(key)
    cond = null_safe_key(first, stored, key)
    return first.join(stored, cond, "left_anti").select(*incoming.columns)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Adds ``orphan``: the key is non-null and matches no parent row exactly."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).distinct().withColumn("_found", F.lit(True))
    joined = child.join(parents, child[key] == parents["_pk"], "left")
    return joined.withColumn("orphan", F.col(key).isNotNull() & F.col("_found").isNull()).drop("_pk", "_found")


def _ordered_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned on the whole sort key, with ``_slice``, the place of its slice in the order.

    A hot value of the leading column is still split across tasks. The rows are checkpointed, so that every
    later step sees the same slices even when a task is rerun.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    return df.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint()


def assign_serial_ids(df: DataFrame, order: list[str], start: Column | int) -> DataFrame:
    """Serial ids ``start + 1, start + 2, ...`` following ``order`` ascending, nulls first.

    ``order`` must tell every row apart. Each task numbers one slice of the order. The slice
    sizes form a table with one row per slice (at most the shuffle partition
    count, so its broadcast is bounded); their running sum gives each slice its first id.
    """
    sliced = _ordered_slices(df, order)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(w_all), F.lit(0))).drop("_n")
    w = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = sliced.join(F.broadcast(offsets), "_slice").withColumn("_rn", F.row_number().over(w))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn("id", (start_col + F.col("_before") + F.col("_rn")).cast("long")).drop("_slice", "_before", "_rn")


def largest_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` of all rows before this one in ``order``, null if there is none.

    Works on slices of the order like :func:`assign_serial_ids`, with one row per slice for what lies before it.
    """
    sliced = _ordered_slices(df, order)
    tops = sliced.groupBy("_slice").agg(F.max(value).alias("_top"))
    before = tops.withColumn("_before", F.max("_top").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).drop("_top")
    within = F.max(value).over(Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(Window.unboundedPreceding, -1))
    return sliced.join(F.broadcast(before), "_slice").withColumn(name, F.greatest("_before", within)).drop("_slice", "_before")


def stored_among(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values of ``df`` that ``stored`` holds.

    When ``df`` is a small batch, Spark sends its keys to the large table by its own size check instead of
    shuffling that table.
    """
    return stored.select(key).join(df.select(key).distinct(), key, "left_semi").distinct()


def _few_keys(df: DataFrame, key: str) -> list | None:
    """The distinct ``key`` values of ``df``, or None if there are more than :data:`PUSHED_KEYS`."""
    keys = df.select(key).where(F.col(key).isNotNull())
    # Spark stops reading after so many rows, which is enough to tell that a large batch has more keys.
    rows = keys.limit(10 * PUSHED_KEYS).collect()
    found = {row[0] for row in rows}
    if len(rows) == 10 * PUSHED_KEYS and len(found) <= PUSHED_KEYS:
        found = {row[0] for row in keys.distinct().limit(PUSHED_KEYS + 1).collect()}
    return sorted(found) if len(found) <= PUSHED_KEYS else None


def few_of(stored: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """``stored`` without rows that a ``df`` of few keys can't meet; ``df`` has to be cheap to read twice, such as a micro-batch.

    The keys of a small batch are written into the condition on ``stored``. Parquet then skips every row group whose
    Bloom filter (see :data:`fraudlane.sources.sinks.KEY_INDEX`) holds none of them.
    """
    keys = _few_keys(df, key)
    return stored if keys is None else stored.where(F.col(key).isin(keys))


def without_stored(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``stored``."""
    return df.join(stored_among(df, stored, key), key, "left_anti")


def _sent_whole(df: DataFrame) -> bool:
    """Whether Spark's own size check lets it send ``df`` to every executor instead of shuffling it."""
    limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def without_stored_few(df: DataFrame, stored: DataFrame, key: str, batch: DataFrame | None = None) -> DataFrame:
    """:func:`without_stored` for a micro-batch. ``batch`` may give rows with the same keys as ``df`` that are cheaper to read.

    Few keys are looked up as in :func:`few_of`. More keys are sent to ``stored`` first, so that only those found there are
    shuffled. That would save nothing for a batch too large to be sent, which is compared with ``stored`` at once.
    """
    batch = df if batch is None else batch
    keys = _few_keys(batch, key)
    if keys is not None:
        stored = stored.where(F.col(key).isin(keys))
    elif _sent_whole(batch.select(key).distinct()):
        stored = stored_among(batch, stored, key)
    return df.join(stored.select(key), key, "left_anti")

"""Running totals and exact quantiles of large groups.

A window over a whole group would sort it in one task. Here each group is cut into consecutive parts, by time
or by size of value. Parts are totalled first, which gives a small table; only rows of one part are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.functions.expressions import ceil_div, floor_div

HOUR_MICROS = 3_600_000_000


def value_band(value: Column) -> Column:
    """Number of the band, about 1.5% wide, that a double lies in. A larger value never has a lower band; NaN has the highest."""
    place = F.signum(value) * (F.log(F.abs(value)) * 64 + 50_000)
    return F.floor(F.when(F.isnan(value), F.lit(float("inf"))).otherwise(F.coalesce(place, F.lit(0.0))))


def nearest_rank(df: DataFrame, group: Sequence[str], value: str, percent: int) -> DataFrame:
    """Per group, the value at rank ``ceil(percent * n / 100)`` of its ``n`` non-null values in order, NaN being largest.

    Groups without a value give no row. The columns of ``group`` must not be null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value_band(F.col(value)).alias("_band"), value).agg(F.count(F.lit(1)).alias("_n"))
    bands = counts.groupBy(*group, "_band").agg(F.sum("_n").alias("_n"))
    whole = Window.partitionBy(*group)
    up_to = F.sum("_n").over(whole.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0))
    found = bands.withColumns({"_rank": ceil_div(F.sum("_n").over(whole) * F.lit(percent), 100), "_before": up_to - F.col("_n")}).where(
        (F.col("_before") < F.col("_rank")) & (F.col("_before") + F.col("_n") >= F.col("_rank"))
    )
    fine = counts.join(found.drop("_n"), [*group, "_band"])
    reached = F.col("_before") + F.sum("_n").over(whole.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return fine.withColumn("_reached", reached).where(F.col("_reached") >= F.col("_rank")).groupBy(*group).agg(F.min(value).alias(value))


def totals_at(moments: DataFrame, events: DataFrame, key: str, at: str, totals: Sequence[str], part_us: int = HOUR_MICROS) -> DataFrame:
    """Adds to each row of ``moments`` the sums of the columns ``totals`` over the key's ``events`` at or before it.

    ``at`` holds whole microseconds in both tables, and ``key`` and ``at`` must not be null. No task holds more than
    one key's events of one part of time, besides one row for each part.
    """
    types = dict(events.dtypes)
    points = moments.select(key, at, F.struct(*moments.columns).alias("_row"), *[F.lit(0).cast(types[c]).alias(c) for c in totals])
    rows = points.unionByName(events.select(key, at, *totals), allowMissingColumns=True).withColumn("_part", floor_div(F.col(at), part_us))
    inside = Window.partitionBy(key, "_part").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(key, "_part").agg(*[F.sum(c).alias(c) for c in totals])
    parts = parts.select(key, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in totals])
    own = rows.select(key, "_part", "_row", *[F.sum(c).over(inside).alias(c) for c in totals]).where(F.col("_row").isNotNull())
    return own.join(parts, [key, "_part"]).select("_row.*", *[(F.col(c) + F.col(f"_before_{c}")).alias(c) for c in totals])

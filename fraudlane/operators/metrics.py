"""Metric series: producing the three alerted series and evaluating series on
the 15-second grid.

Samples are ``metric, labels, series, ts, value``; ``series`` is the label map
as sorted ``k=v`` pairs, because Spark cannot group or join on a map. Times
are handled as integer microseconds, so tick arithmetic is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.functions.expressions import ceil_div, floor_div, is_number, label_series
from fraudlane.operators.totals import nearest_rank

SECOND = 1_000_000
STEP = 15 * SECOND
DAY = 86_400 * SECOND


def normalize_samples(points: DataFrame) -> DataFrame:
    """One sample per metric, series and ts; repeats collapse to the largest value (NaN largest)."""
    df = points.withColumn("series", label_series(F.col("labels")))
    return df.groupBy("metric", "series", "ts").agg(F.max("value").alias("value"), F.first("labels").alias("labels"))


def window_end(ts: Column, every_us: int) -> Column:
    """End of the epoch-aligned window ``[w, w + every)`` holding ``ts``."""
    return F.timestamp_micros((floor_div(F.unix_micros(ts), every_us) + 1) * F.lit(every_us))


def score_average(tx: DataFrame, every_s: int = 15) -> DataFrame:
    """``fraud_score_average``: mean valid score per window, stamped at the window end."""
    s = tx.where(is_number(F.col("score")) & F.col("timestamp").isNotNull())
    out = s.groupBy(window_end(F.col("timestamp"), every_s * SECOND).alias("ts")).agg(F.avg("score").alias("value"))
    return out.select(F.lit("fraud_score_average").alias("metric"), F.lit("").alias("series"), "ts", "value")


def latency_quantile(requests: DataFrame, every_s: int = 3600, q_percent: int = 95) -> DataFrame:
    """Exact nearest-rank latency quantile per instance and window. Lines logged twice count once."""
    r = requests.dropDuplicates(["request_id"]).withColumn("ts_end", window_end(F.col("ts"), every_s * SECOND))
    series = F.concat(F.lit("instance="), F.col("instance"), F.lit(f",quantile=0.{q_percent}"))
    return nearest_rank(r, ["instance", "ts_end"], "duration_s", q_percent).select(
        F.lit("http_request_duration_seconds").alias("metric"), series.alias("series"), F.col("ts_end").alias("ts"), F.col("duration_s").alias("value")
    )


def route_health(requests: DataFrame, slow_s: float = 0.1) -> DataFrame:
    """Requests, errors, slow requests and the exact 95th percentile of durations per day and route.

    Query strings are cut off the route, lines logged twice count once, and null or NaN durations are neither slow nor ranked.
    """
    r = requests.select("request_id", F.to_date("ts").alias("day"), F.substring_index("route", "?", 1).alias("route"), "status", "duration_s")
    r = r.dropDuplicates(["request_id"]).withColumn("duration_s", F.when(is_number(F.col("duration_s")), F.col("duration_s")))
    counts = r.groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("duration_s") > slow_s).alias("slow"),
    )
    return counts.join(nearest_rank(r, ["day", "route"], "duration_s", 95).withColumnRenamed("duration_s", "p95_s"), ["day", "route"], "left")


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """``kafka_consumer_group_lag``: lag floored at 0, summed per read, group and topic."""
    o = offsets.where(F.col("committed_offset").isNotNull())
    lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    per_partition = o.groupBy("ts", "consumer_group", "topic", "partition_id").agg(F.max(lag).alias("_lag"))
    summed = per_partition.groupBy("ts", "consumer_group", "topic").agg(F.sum("_lag").alias("_sum"))
    series = F.concat(F.lit("consumergroup="), F.col("consumer_group"), F.lit(",topic="), F.col("topic"))
    return summed.select(F.lit("kafka_consumer_group_lag").alias("metric"), series.alias("series"), "ts", F.col("_sum").cast("double").alias("value"))


def _chunk(us: Column) -> Column:
    """Number of the day that a time lies in. Long series are worked off day by day, so no task holds a whole one."""
    return floor_div(us, DAY)


def sample_on_grid(samples: DataFrame, end_us: int, step_us: int = STEP, lookback_us: int = 300 * SECOND) -> DataFrame:
    """Each series evaluated at every tick: the newest sample in ``(t - lookback, t]``.

    A sample is the answer for the ticks from its own time up to (not
    including) the next sample or the end of its lookback, whichever is first.
    Each sample therefore expands to at most ``lookback / step`` ticks with a
    ``lead`` over its series and one ``explode``: an as-of lookup without a join.
    The next sample matters only within the lookback, so a day needs no more than the first ones of the next.
    """
    key = ["metric", "series"]
    us = F.unix_micros("ts")
    days = F.sequence(_chunk(us - F.lit(lookback_us)), _chunk(us))
    df = samples.select(*key, "labels", "value", us.alias("_us"), F.explode(days).alias("_day"))
    df = df.withColumn("_next", F.lead("_us").over(Window.partitionBy(*key, "_day").orderBy("_us"))).where(F.col("_day") == _chunk(F.col("_us")))
    stop = F.least(F.coalesce(F.col("_next"), F.lit(1 << 62)), F.col("_us") + F.lit(lookback_us)) - F.lit(1)
    first = ceil_div(F.col("_us"), step_us)
    last = F.least(floor_div(stop, step_us), F.lit(end_us // step_us))
    ticks = F.when(first <= last, F.sequence(first, last))
    out = df.select(*key, "labels", "value", F.explode(ticks).alias("_tick"))
    return out.select(*key, "labels", F.timestamp_micros(F.col("_tick") * F.lit(step_us)).alias("ts"), "value")


def avg_over_time(samples: DataFrame, end_us: int, range_us: int = 3600 * SECOND, step_us: int = STEP) -> DataFrame:
    """Unweighted mean of each series' raw samples in ``(t - range, t]`` at every tick.

    Samples are summed per tick they round up to; a sample in ``(t - range, t]``
    is exactly one whose tick lies in ``[t - range + step, t]``. The sums go to every day on which they
    count. There, only the ticks covered by some sample are generated (contiguous runs per series), the
    tick sums are joined on, and a range frame over tick numbers adds them up.
    """
    key, day_key = ["metric", "series"], ["metric", "series", "_day"]
    steps = range_us // step_us
    tick = ceil_div(F.unix_micros("ts"), step_us)
    sums = samples.groupBy(*key, tick.alias("_tick")).agg(
        F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_cnt"), F.first("labels").alias("labels")
    )
    day_of = _chunk(F.col("_tick") * F.lit(step_us))
    buckets = sums.withColumn("_day", F.explode(F.sequence(day_of, _chunk((F.col("_tick") + F.lit(steps - 1)) * F.lit(step_us)))))
    w = Window.partitionBy(*day_key).orderBy("_tick")
    runs = buckets.withColumn("_gap", F.coalesce(F.col("_tick") - F.lag("_tick").over(w), F.lit(1 << 40)) > F.lit(steps))
    runs = runs.withColumn("_run", F.sum(F.col("_gap").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy(*day_key, "_run").agg(F.min("_tick").alias("_a"), F.max("_tick").alias("_b"), F.first("labels").alias("labels"))
    last = F.least(F.col("_b") + F.lit(steps - 1), F.lit(end_us // step_us))
    grid = spans.where(F.col("_a") <= F.lit(end_us // step_us)).select(*day_key, "labels", F.explode(F.sequence("_a", last)).alias("_tick"))
    dense = grid.join(buckets.drop("labels"), [*day_key, "_tick"], "left")
    frame = Window.partitionBy(*day_key).orderBy("_tick").rangeBetween(-(steps - 1), 0)
    agg = dense.select(*day_key, "labels", "_tick", F.sum("_sum").over(frame).alias("_s"), F.sum("_cnt").over(frame).alias("samples"))
    out = agg.where((F.col("samples") > 0) & (F.col("_day") == day_of))
    return out.select(*key, "labels", F.timestamp_micros(F.col("_tick") * F.lit(step_us)).alias("ts"),
                      (F.col("_s") / F.col("samples")).alias("value"), F.col("samples").cast("long").alias("samples"))


def threshold_breaches(points: DataFrame, metric: str, matchers: dict[str, str] | None, op: str, threshold: float) -> DataFrame:
    """Points of ``metric`` whose labels match and whose value is strictly beyond ``threshold``.

    NaN never breaches (in Spark ``NaN > x`` is true, so it is excluded first).
    """
    cond = (F.col("metric") == F.lit(metric)) & ~F.isnan("value") & F.col("value").isNotNull()
    for k, v in (matchers or {}).items():
        cond = cond & F.coalesce(F.try_element_at(F.col("labels"), F.lit(k)) == F.lit(v), F.lit(False))
    if op == ">":
        cond = cond & (F.col("value") > F.lit(threshold))
    elif op == "<":
        cond = cond & (F.col("value") < F.lit(threshold))
    else:
        raise ValueError(f"unsupported comparison {op!r}")
    return points.where(cond)


def hold_for(breaches: DataFrame, hold_s: int, step_us: int = STEP) -> DataFrame:
    """Pending / firing state of breaching ticks.

    Consecutive ticks one step apart form a run; ``active_since`` is the run's first tick. Firing once
    ``ts - active_since >= hold``. Runs are found day by day; then a table with one row per series and day tells
    where the run began that is still going on when a day begins.
    """
    key = ["metric", "series"]
    us = F.unix_micros("ts")
    by_tick = Window.partitionBy(*key, "_day").orderBy("ts")
    df = breaches.withColumn("_day", _chunk(us))
    df = df.withColumn("_start", F.when(F.coalesce(us - F.lag(us).over(by_tick), F.lit(-1)) != F.lit(step_us), us))
    df = df.withColumn("_since", F.max("_start").over(by_tick.rowsBetween(Window.unboundedPreceding, 0)))

    days = df.groupBy(*key, "_day").agg(F.min(us).alias("_first"), F.max(us).alias("_last"), F.max("_start").alias("_start"))
    by_day = Window.partitionBy(*key).orderBy("_day")
    days = days.withColumn("_goes_on", F.coalesce(F.col("_first") - F.lag("_last").over(by_day) == F.lit(step_us), F.lit(False)))
    began = F.when(~F.col("_goes_on") | (F.col("_start") > F.col("_first")), F.col("_start"))
    days = days.withColumn("_began", F.max(began).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    carried = days.where("_goes_on").select(*key, "_day", F.col("_first").alias("_since"), "_began")

    df = df.join(carried, [*key, "_day", "_since"], "left")
    since = F.coalesce("_began", "_since")
    state = F.when(us - since >= F.lit(hold_s * SECOND), "firing").otherwise("pending")
    return df.select(*breaches.columns, F.timestamp_micros(since).alias("active_since"), state.alias("state"))

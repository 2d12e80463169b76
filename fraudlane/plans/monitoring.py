"""Monitoring jobs: the three alerted series, grid evaluation and the alert rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlane.config import tune
from fraudlane.operators import alerts as AL
from fraudlane.operators import metrics as MT
from fraudlane.sources.tables import read_table

SAMPLE_COLUMNS = ["metric", "series", "ts", "value"]


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return MT.normalize_samples(read_table(spark, root, "metric_points"))


def _end_us(samples: DataFrame, end=None) -> int:
    """The evaluation end in microseconds: ``end`` or the latest sample time.

    The default needs one aggregate value from the data; it is fetched as a
    single scalar so every later step stays a plain per-series job.
    """
    if end is not None:
        return int(samples.sparkSession.createDataFrame([(str(end),)], "e string").select(F.unix_micros(F.col("e").cast("timestamp"))).first()[0])
    row = samples.agg(F.max(F.unix_micros("ts"))).first()
    return int(row[0]) if row and row[0] is not None else 0


def normalize_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """Scraped samples keyed by series, repeats collapsed."""
    tune(spark)
    return _samples(spark, root).select(SAMPLE_COLUMNS)


def score_average_series(spark: SparkSession, root: str, every_s: int = 15) -> DataFrame:
    """The mean-score series from stored transactions, per epoch-aligned window."""
    tune(spark)
    return MT.score_average(read_table(spark, root, "tx_ledger"), every_s)


def latency_quantile_series(spark: SparkSession, root: str, every_s: int = 3600) -> DataFrame:
    """Nearest-rank p95 request latency per instance and window."""
    tune(spark)
    return MT.latency_quantile(read_table(spark, root, "api_requests"), every_s)


def route_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Volume, errors, slow requests and exact p95 latency of each scoring-service route per day."""
    return MT.route_health(read_table(tune(spark), root, "api_requests"))


def consumer_lag_series(spark: SparkSession, root: str) -> DataFrame:
    """Consumer-group lag per offset read, group and topic."""
    tune(spark)
    return MT.consumer_lag(read_table(spark, root, "consumer_offsets"))


def sample_on_grid(spark: SparkSession, root: str, end=None) -> DataFrame:
    """Every series at each 15 s tick with a five-minute lookback."""
    tune(spark)
    s = _samples(spark, root)
    return MT.sample_on_grid(s, _end_us(s, end)).select(SAMPLE_COLUMNS)


def avg_over_time_hourly(spark: SparkSession, root: str, end=None) -> DataFrame:
    """Each series' one-hour mean of raw samples at each 15 s tick."""
    tune(spark)
    s = _samples(spark, root)
    return MT.avg_over_time(s, _end_us(s, end)).select(*SAMPLE_COLUMNS, "samples")


def threshold_breaches(spark: SparkSession, root: str, metric: str = "http_request_duration_seconds",
                       matchers: dict | None = None, op: str = ">", threshold: float = 0.1) -> DataFrame:
    """Grid points of the chosen series strictly beyond a constant."""
    tune(spark)
    matchers = {"quantile": "0.95"} if matchers is None else matchers
    s = _samples(spark, root)
    end = _end_us(s)
    grid = MT.sample_on_grid(s.where(F.col("metric") == F.lit(metric)), end)
    return MT.threshold_breaches(grid, metric, matchers, op, threshold).select(SAMPLE_COLUMNS)


def hold_for_alerts(spark: SparkSession, root: str, hold_s: int = 60) -> DataFrame:
    """Pending and firing states of the default breaches with a hold time."""
    tune(spark)
    s = _samples(spark, root)
    end = _end_us(s)
    metric = "http_request_duration_seconds"
    grid = MT.sample_on_grid(s.where(F.col("metric") == F.lit(metric)), end)
    b = MT.threshold_breaches(grid, metric, {"quantile": "0.95"}, ">", 0.1).select(SAMPLE_COLUMNS)
    return MT.hold_for(b, hold_s).select(*SAMPLE_COLUMNS, "active_since", "state")


def _rule(spark: SparkSession, root: str, name: str) -> DataFrame:
    tune(spark)
    s = _samples(spark, root)
    rule = next(r for r in AL.RULES if r.name == name)
    return AL.evaluate_rule(s, rule, _end_us(s))


def alert_high_latency(spark: SparkSession, root: str) -> DataFrame:
    """p95 request latency above 0.1 s for one minute (fires on the 5th tick)."""
    return _rule(spark, root, "LatenceHaute")


def alert_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag above 10000 for two minutes (fires on the 9th tick)."""
    return _rule(spark, root, "KafkaLagEleve")


def alert_model_drift(spark: SparkSession, root: str) -> DataFrame:
    """One-hour mean of the average score below 0.05 for 30 minutes (121st tick)."""
    return _rule(spark, root, "DriftModele")


def evaluate_alert_rules(spark: SparkSession, root: str) -> DataFrame:
    """All three rules in one alert table with severities and summaries."""
    tune(spark)
    s = _samples(spark, root)
    return AL.evaluate_rules(s, _end_us(s))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each alert run from first breach to end, whether and when it fired, and its peak."""
    return AL.episodes(evaluate_alert_rules(spark, root))


def alert_notification_log(spark: SparkSession, root: str) -> DataFrame:
    """Every pending, firing and resolved change of the three alert rules, one row per change."""
    tune(spark)
    s = _samples(spark, root)
    end = _end_us(s)
    return AL.notifications(AL.evaluate_rules(s, end), end)


def metric_gap_report(spark: SparkSession, root: str, step_s: float = 15.0) -> DataFrame:
    """Missed scrapes: consecutive samples of a series more than 1.5 intervals apart."""
    tune(spark)
    s = _samples(spark, root)
    w = Window.partitionBy("metric", "series").orderBy("ts")
    us = F.unix_micros("ts")
    df = s.select("metric", "series", "ts", F.lead("ts").over(w).alias("gap_end"), F.lead(us).over(w).alias("_nus"), us.alias("_us"))
    gaps = df.where((F.col("_nus") - F.col("_us")) > F.lit(int(step_s * 1.5 * MT.SECOND)))
    missing = F.round((F.col("_nus") - F.col("_us")) / F.lit(step_s * MT.SECOND)).cast("long") - F.lit(1)
    return gaps.select("metric", "series", F.col("ts").alias("gap_start"), "gap_end", missing.alias("missing"))


def partition_lag_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer partition's lag at its latest reading with a committed offset."""
    tune(spark)
    o = read_table(spark, root, "consumer_offsets").where(F.col("committed_offset").isNotNull())
    last = F.max(F.struct("ts", F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0)).alias("lag")))
    out = o.groupBy("consumer_group", "topic", "partition_id").agg(last.alias("_l"))
    return out.select("consumer_group", "topic", "partition_id", F.col("_l.ts").alias("ts"), F.col("_l.lag").alias("lag"))


def metric_series_union(spark: SparkSession, root: str, latency_every_s: int = 15) -> DataFrame:
    """The three alerted series produced from the tables (batch twin of the metrics stream)."""
    tune(spark)
    parts = [
        MT.score_average(read_table(spark, root, "tx_ledger"), 15),
        MT.latency_quantile(read_table(spark, root, "api_requests"), latency_every_s),
        MT.consumer_lag(read_table(spark, root, "consumer_offsets")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, over views named like the tables) stating what each query returns.

SERIES_SQL = "array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || coalesce(e.value, '')), ',')"

NORMALIZED_CTE = f"""
norm AS (
  SELECT metric, {SERIES_SQL} AS series, ts, max(value) AS value FROM metric_points GROUP BY ALL)
"""

NORMALIZE_METRIC_SAMPLES_SQL = "WITH" + NORMALIZED_CTE + "SELECT * FROM norm"

SCORE_AVERAGE_SERIES_SQL = """
SELECT 'fraud_score_average' AS metric, '' AS series,
       to_timestamp((floor(epoch_us("timestamp") / 15000000) + 1) * 15) AS ts, avg(score) AS value
FROM tx_ledger WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan' AND "timestamp" IS NOT NULL GROUP BY 3
"""

LATENCY_QUANTILE_SERIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests),
d AS (SELECT instance, to_timestamp((floor(epoch_us(ts) / 3600000000) + 1) * 3600) AS ts_end, duration_s
      FROM r WHERE duration_s IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY instance, ts_end ORDER BY duration_s) AS rn,
             count(*) OVER (PARTITION BY instance, ts_end) AS n FROM d)
SELECT 'http_request_duration_seconds' AS metric, 'instance=' || instance || ',quantile=0.95' AS series, ts_end AS ts,
       duration_s AS value
FROM k WHERE rn = (n * 95 + 99) // 100
"""

CONSUMER_LAG_SERIES_SQL = """
WITH p AS (
  SELECT ts, consumer_group, topic, partition_id, max(greatest(end_offset - committed_offset, 0)) AS lag
  FROM consumer_offsets WHERE committed_offset IS NOT NULL GROUP BY ALL)
SELECT 'kafka_consumer_group_lag' AS metric, 'consumergroup=' || consumer_group || ',topic=' || topic AS series, ts,
       CAST(sum(lag) AS DOUBLE) AS value
FROM p GROUP BY ALL
"""

PARTITION_LAG_LATEST_SQL = """
SELECT consumer_group, topic, partition_id, max(ts) AS ts,
       arg_max(greatest(end_offset - committed_offset, 0), ts) AS lag
FROM consumer_offsets WHERE committed_offset IS NOT NULL GROUP BY ALL
"""

METRIC_GAP_REPORT_SQL = "WITH" + NORMALIZED_CTE + """,
g AS (SELECT metric, series, ts AS gap_start, lead(ts) OVER (PARTITION BY metric, series ORDER BY ts) AS gap_end FROM norm)
SELECT metric, series, gap_start, gap_end,
       CAST(round((epoch_us(gap_end) - epoch_us(gap_start)) / 15000000.0) AS BIGINT) - 1 AS missing
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 22500000
"""

GRID_CTE = "WITH" + NORMALIZED_CTE + """,
bounds AS (
  SELECT metric, series, CAST(ceil(epoch_us(min(ts)) / 15000000) AS BIGINT) AS t0,
         (SELECT CAST(floor(epoch_us(max(ts)) / 15000000) AS BIGINT) FROM norm) AS t1
  FROM norm GROUP BY ALL),
ticks AS (SELECT metric, series, to_timestamp(unnest(range(t0, t1 + 1)) * 15) AS tick FROM bounds),
grid AS (
  SELECT k.metric, k.series, k.tick AS ts, n.value, n.ts AS sample_ts
  FROM ticks k ASOF JOIN norm n ON k.metric = n.metric AND k.series = n.series AND n.ts <= k.tick)
"""

SAMPLE_ON_GRID_SQL = GRID_CTE + """
SELECT metric, series, ts, value FROM grid WHERE epoch_us(sample_ts) > epoch_us(ts) - 300000000
"""

AVG_OVER_TIME_HOURLY_SQL = "WITH" + NORMALIZED_CTE + """,
bounds AS (
  SELECT metric, series, CAST(ceil(epoch_us(min(ts)) / 15000000) AS BIGINT) AS t0,
         (SELECT CAST(floor(epoch_us(max(ts)) / 15000000) AS BIGINT) FROM norm) AS t1
  FROM norm GROUP BY ALL),
ticks AS (SELECT metric, series, unnest(range(t0, t1 + 1)) * 15000000 AS tick_us FROM bounds)
SELECT k.metric, k.series, to_timestamp(k.tick_us / 1000000) AS ts, avg(n.value) AS value, count(*) AS samples
FROM ticks k JOIN norm n ON k.metric = n.metric AND k.series = n.series
 AND epoch_us(n.ts) > k.tick_us - 3600000000 AND epoch_us(n.ts) <= k.tick_us
GROUP BY k.metric, k.series, k.tick_us
"""

ROUTE_HEALTH_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, CAST(ts AS DATE) AS day, split_part(route, '?', 1) AS route, status, CASE WHEN NOT isnan(duration_s) THEN duration_s END AS d
  FROM api_requests
)
SELECT day, route, count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, count(*) FILTER (d > 0.1) AS slow,
  list_sort(list(d) FILTER (d IS NOT NULL))[(count(d) * 95 + 99) // 100] AS p95_s
FROM r GROUP BY day, route
"""

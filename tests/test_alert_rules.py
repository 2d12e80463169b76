"""Series on the grid, hold times and alert rules against plain walks over made-up samples that cross midnight."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from fraudlane.operators import metrics as MT
from fraudlane.sources.tables import METRIC_SCHEMA
from fraudlane.streaming import jobs as S

MIDNIGHT = int(dt.datetime(2025, 9, 2, tzinfo=dt.timezone.utc).timestamp())
STEP = 15


def _samples(spark, series):
    rows = [("m", name, {"job": name}, dt.datetime.fromtimestamp(t, dt.timezone.utc), v) for name, points in series.items() for t, v in points.items()]
    return spark.createDataFrame(rows, "metric string, series string, labels map<string,string>, ts timestamp, value double")


def _found(df, *values):
    return {(r["series"], int(r["ts"].timestamp())): tuple(r[v] for v in values) for r in df.collect()}


def _patchy(seed, start, end):
    """Samples with jitter, pauses of up to hours, and stretches that lie around midnight."""
    rng, t, found = random.Random(seed), start, {}
    while t < end:
        found[t] = rng.random()
        t += rng.choice([14, 15, 15, 16, 30, 290, 310, 4000] if rng.random() < 0.1 else [14, 15, 15, 16])
    return found


def test_grid_and_hourly_means_equal_a_walk_over_each_series(spark):
    series = {f"s{i}": _patchy(i, MIDNIGHT - 9000 + i, MIDNIGHT + 7000) for i in range(3)} | {"edge": {MIDNIGHT - 1: 1.0, MIDNIGHT: 2.0, MIDNIGHT + 86_400: 3.0}}
    end = MIDNIGHT + 90_000
    newest, means = {}, {}
    for name, points in series.items():
        for tick in range(-(-min(points) // STEP) * STEP, end + 1, STEP):
            near = [t for t in points if tick - 3600 < t <= tick]
            if near:
                means[name, tick] = (sum(points[t] for t in near) / len(near), len(near))
                if max(near) > tick - 300:
                    newest[name, tick] = (points[max(near)],)
    samples = _samples(spark, series)
    assert _found(MT.sample_on_grid(samples, end * MT.SECOND), "value") == newest
    got = _found(MT.avg_over_time(samples, end * MT.SECOND), "value", "samples")
    assert got.keys() == means.keys()
    assert all(got[k][1] == n and math.isclose(got[k][0], mean) for k, (mean, n) in means.items())


def test_runs_keep_their_start_over_days(spark):
    ticks = {
        "three days": range(MIDNIGHT - 90, MIDNIGHT + 2 * 86_400 + 60, STEP),
        "ends at midnight": range(MIDNIGHT - 60, MIDNIGHT, STEP),
        "pauses at midnight": [t for t in range(MIDNIGHT - 60, MIDNIGHT + 90, STEP) if t != MIDNIGHT],
        "ends and starts again": [*range(MIDNIGHT - 30, MIDNIGHT + 30, STEP), *range(MIDNIGHT + 60, MIDNIGHT + 90, STEP), *range(MIDNIGHT + 86_400, MIDNIGHT + 86_430, STEP)],
    }
    want = {}
    for name, times in ticks.items():
        since = before = None
        for t in times:
            since = since if before == t - STEP else t
            before = t
            want[name, t] = (since, "firing" if t - since >= 60 else "pending")
    held = MT.hold_for(_samples(spark, {name: dict.fromkeys(times, 1.0) for name, times in ticks.items()}), 60)
    assert _found(held.withColumn("since", F.unix_seconds("active_since")), "since", "state") == want


def _points(spark, start, ticks):
    """All three rules' metrics beyond their thresholds at every tick."""
    beyond = (
        ("http_request_duration_seconds", {"quantile": "0.95"}, 0.2), ("http_request_duration_seconds", {"quantile": "0.5"}, 0.2),
        ("kafka_consumer_group_lag", {"topic": "t"}, 10_001.0), ("fraud_score_average", {"job": "j"}, 0.01),
    )
    rows = [(m, labels, dt.datetime.fromtimestamp(start + i * STEP, dt.timezone.utc), v) for i in ticks for m, labels, v in beyond]
    return spark.createDataFrame(rows, METRIC_SCHEMA)

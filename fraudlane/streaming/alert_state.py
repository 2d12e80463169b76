"""Alert rule state kept continuously over streamed metric samples.

Samples are routed to their rules, then grouped by (alert, series). A series' samples wait in the state store, one
entry for each hour, until the event-time watermark has passed their ticks: then no earlier sample can
arrive any more, so a tick's value and state are final and match the batch evaluation. Ticks are evaluated
hour by hour, so that a backlog of weeks never sits in memory at once. A timer on the next tick wakes a series as
the watermark moves, even when it sends nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from fraudlane.functions.expressions import label_series
from fraudlane.operators.alerts import RULES, Rule
from fraudlane.sources.tables import read_table_stream
from fraudlane.streaming.runner import read_or_empty, run_available

STEP_MS = 15_000
LOOKBACK_MS = 300_000
HOUR_MS = 3_600_000

OUTPUT_SCHEMA = (
    "alert string, series string, ts timestamp, value double, active_since timestamp, state string, severity string, summary string"
)
OUTPUT_COLUMNS = ["alert", "series", "ts", "value", "active_since", "state", "severity", "summary"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _rule_rows(samples: DataFrame, rule: Rule) -> DataFrame:
    cond = F.col("metric") == F.lit(rule.metric)
    for k, v in rule.matchers.items():
        cond = cond & F.coalesce(F.try_element_at(F.col("labels"), F.lit(k)) == F.lit(v), F.lit(False))
    return samples.where(cond).select(F.lit(rule.name).alias("alert"), "series", "ts", "value")


def _evaluate(rule: Rule, ts: np.ndarray, val: np.ndarray, ticks: np.ndarray) -> np.ndarray:
    """Rule value at each tick from sorted samples (ms); NaN where the tick has no value."""
    hi = np.searchsorted(ts, ticks, side="right")
    if rule.range_s:
        lo = np.searchsorted(ts, ticks - rule.range_s * 1000, side="right")
        csum = np.concatenate([[0.0], np.cumsum(np.nan_to_num(val, nan=0.0))])
        cnan = np.concatenate([[0], np.cumsum(np.isnan(val))])
        n = hi - lo
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = (csum[hi] - csum[lo]) / n
        mean = np.where(cnan[hi] - cnan[lo] > 0, np.nan, mean)
        return np.where(n > 0, mean, np.inf)  # inf marks "no value" (distinct from a NaN value)
    idx = hi - 1
    ok = (idx >= 0) & (ts[np.clip(idx, 0, None)] > ticks - LOOKBACK_MS)
    return np.where(ok, val[np.clip(idx, 0, None)], np.inf)


def _breach(rule: Rule, v: np.ndarray) -> np.ndarray:
    finite = ~np.isnan(v) & ~np.isinf(v)
    with np.errstate(invalid="ignore"):
        return finite & ((v > rule.threshold) if rule.op == ">" else (v < rule.threshold))


def _merged(ts: np.ndarray, val: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Samples in order of time. Those at one time collapse to the largest value, NaN counting as largest."""
    order = np.lexsort((val, ts))  # NaN sorts last
    ts, val = ts[order], val[order]
    last = np.append(ts[1:] != ts[:-1], True)[: len(ts)]
    return ts[last], val[last]


class AlertState(StatefulProcessor):
    """State of one rule on one series: its recent samples by hour, the last tick evaluated and the run in progress."""

    def __init__(self, rules: list[Rule]):
        self.rules = {r.name: r for r in rules}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.samples = handle.getMapState("samples", "hour long", "ts array<long>, val array<double>")
        self.progress = handle.getValueState("progress", "last_tick long, since long, prev_tick long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for pdf in rows:
            ts, val = pdf["ts"].to_numpy(dtype="datetime64[ms]").astype("int64"), pdf["value"].to_numpy(dtype="float64")
            for hour in np.unique(ts // HOUR_MS).tolist():
                here = ts // HOUR_MS == hour
                old_ts, old_val = self._read(hour)
                new = _merged(np.concatenate([old_ts, ts[here]]), np.concatenate([old_val, val[here]]))
                self.samples.updateValue((hour,), tuple(part.tolist() for part in new))
        yield from self._evaluate_closed(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._evaluate_closed(key, timerValues.getCurrentWatermarkInMs())

    def _read(self, *hours: int) -> tuple[np.ndarray, np.ndarray]:
        found = [self.samples.getValue((h,)) for h in hours if self.samples.containsKey((h,))]
        return tuple(np.concatenate([np.asarray(f[i], dtype=kind) for f in found] or [np.empty(0, kind)]) for i, kind in enumerate(("int64", "float64")))

    def _evaluate_closed(self, key, watermark: int) -> Iterator[pd.DataFrame]:
        """Alert rows of the ticks that the watermark has passed since the last call, at most an hour of them at a time."""
        alert, series = key
        rule = self.rules[alert]
        keep_ms = rule.range_s * 1000 if rule.range_s else LOOKBACK_MS
        hours = sorted(h for (h,) in self.samples.keys())
        close = watermark // STEP_MS * STEP_MS
        last_tick, since, prev_tick = self.progress.get() or (None, -1, -1)
        if last_tick is None:
            last_tick = -(-int(self._read(hours[0])[0][0]) // STEP_MS) * STEP_MS - STEP_MS
        while last_tick < close and hours:
            first = max(last_tick + STEP_MS, hours[0] * HOUR_MS)
            if first > close:
                break
            ticks = np.arange(first, min(close, first // HOUR_MS * HOUR_MS + HOUR_MS - STEP_MS) + 1, STEP_MS, dtype="int64")
            last_tick = int(ticks[-1])
            ts, val = self._read(*[h for h in hours if h * HOUR_MS <= last_tick])
            values = _evaluate(rule, ts, val, ticks)
            out = []
            for t, v, hit in zip(ticks.tolist(), values.tolist(), _breach(rule, values).tolist()):
                if hit:
                    since = since if prev_tick == t - STEP_MS else t
                    prev_tick = t
                    state = "firing" if t - since >= rule.hold_s * 1000 else "pending"
                    out.append((alert, series, t, v, since, state, rule.severity, rule.summary))
            if out:
                frame = pd.DataFrame(out, columns=OUTPUT_COLUMNS)
                yield frame.assign(**{c: pd.to_datetime(frame[c], unit="ms", utc=True) for c in ("ts", "active_since")})
            # The next tick looks back to just after this time.
            for hour in [h for h in hours if (h + 1) * HOUR_MS <= last_tick + STEP_MS - keep_ms]:
                self.samples.removeKey((hour,))
                hours.remove(hour)
        if not hours:
            last_tick = max(last_tick, close)
        self.progress.update((last_tick, since, prev_tick))
        if hours:
            self.handle.registerTimer(max(last_tick + STEP_MS, watermark + 1))


def run_alert_state(spark: SparkSession, root: str, out: str, delay: str = "10 minutes", rules: list[Rule] | None = None) -> DataFrame:
    """Run the stateful rule evaluation over the metric sample stream; return its alert rows."""
    rules = rules or RULES
    raw = read_table_stream(spark, root, "metric_points")
    samples = raw.withColumn("series", label_series(F.col("labels")))
    routed = reduce(DataFrame.unionByName, [_rule_rows(samples, r) for r in rules])
    evaluated = routed.withWatermark("ts", delay).groupBy("alert", "series").transformWithStateInPandas(AlertState(rules), OUTPUT_SCHEMA, "append", "eventTime")
    writer = (
        evaluated.writeStream.format("parquet").outputMode("append").option("path", f"{out}/alerts")
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    )
    # A query takes its settings along when it starts, so other streams of the session keep their own state store.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    run_available(q)
    return read_or_empty(spark, f"{out}/alerts", OUTPUT_SCHEMA)

"""Trailing-window velocity against a brute-force count over hand-built rows."""

from __future__ import annotations

import datetime as dt
import decimal

from fraudlane.operators.velocity import trailing_velocity

HOUR = dt.timedelta(hours=1)


def _rows():
    base = dt.datetime(2024, 5, 1, 9, 59, 59, 999999)
    rows = []
    n = 0

    def add(client, cur, ts, amount):
        nonlocal n
        n += 1
        rows.append((f"t{n:04d}", client, cur, ts, decimal.Decimal(amount)))

    # A hot client: many rows, some exactly one hour or one day apart (the open end of the window).
    for i in range(300):
        add("hot", "EUR", base + dt.timedelta(minutes=7 * i), "1.50")
    add("hot", "EUR", base + HOUR, "10.00")
    add("hot", "EUR", base + 24 * HOUR, "20.00")
    # Same-time peers count each other.
    for _ in range(4):
        add("hot", "EUR", base + dt.timedelta(minutes=30), "0.25")
    # Same client, other currency: its own windows.
    add("hot", "USD", base + dt.timedelta(minutes=30), "99.99")
    # Across an hour boundary by one microsecond.
    add("c2", "EUR", dt.datetime(2024, 5, 1, 11, 0, 0), "5.00")
    add("c2", "EUR", dt.datetime(2024, 5, 1, 10, 59, 59, 999999), "6.00")
    add("c2", "EUR", dt.datetime(2024, 5, 1, 10, 0, 0), "7.00")
    # No time: null features.
    add("c2", "EUR", None, "8.00")
    # Before 1970 (negative bucket numbers).
    add("old", "EUR", dt.datetime(1969, 12, 31, 23, 30), "1.00")
    add("old", "EUR", dt.datetime(1970, 1, 1, 0, 10), "2.00")
    return rows


def _brute(rows, length):
    out = {}
    for tx, client, cur, ts, amt in rows:
        if ts is None:
            out[tx] = (None, None)
            continue
        inside = [a for (_, c, k, t, a) in rows if c == client and k == cur and t is not None and ts - length < t <= ts]
        out[tx] = (len(inside), sum(inside))
    return out


def test_velocity_equals_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "tx_id string, client_id string, currency string, timestamp timestamp, amount decimal(12,2)")
    got = trailing_velocity(df, ["client_id", "currency"], "timestamp", "amount", "tx_id", {"h": 1, "d": 24}).collect()
    assert len(got) == len(rows)
    want_h, want_d = _brute(rows, HOUR), _brute(rows, 24 * HOUR)
    for r in got:
        assert (r.h_count, r.h_amount) == want_h[r.tx_id], r
        assert (r.d_count, r.d_amount) == want_d[r.tx_id], r

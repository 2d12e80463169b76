"""Running totals and quantiles against plain Python, on made-up values."""

import math
import random

from pyspark.sql import functions as F

from fraudlane.operators.model import auc_by_group
from fraudlane.operators.totals import nearest_rank, totals_at

ODD = [float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 5e-324, -1e-300, 1.7e308, -2.5, None]


def test_quantiles_of_odd_values(spark):
    rng = random.Random(1)
    groups = {"odd": ODD, "one": [3.0], "hot": [rng.uniform(0.8, 0.80001) for _ in range(500)], "signs": [rng.gauss(0, 1) for _ in range(301)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for percent in (1, 50, 95, 100):
        got = {r["g"]: r["v"] for r in nearest_rank(df, ["g"], "v", percent).collect()}
        for g, values in groups.items():
            ordered = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), 0 if math.isnan(v) else v))
            want = ordered[-(-percent * len(ordered) // 100) - 1]
            assert got[g] == want or math.isnan(got[g]) and math.isnan(want)
        assert set(got) == set(groups)


def test_totals_count_what_lies_at_or_before_a_moment(spark):
    rng = random.Random(2)
    events = [(rng.choice("ab"), rng.randrange(0, 60), rng.randrange(-3, 9)) for _ in range(200)]
    moments = [(i, k, t) for i, (k, t) in enumerate((k, t) for k in "abc" for t in range(-5, 65, 3))]
    got = totals_at(
        spark.createDataFrame(moments, "i int, k string, at long"), spark.createDataFrame(events, "k string, at long, n long"), "k", "at", ["n"], part_us=10
    )
    assert {r["i"]: r["n"] for r in got.collect()} == {i: sum(n for ek, et, n in events if ek == k and et <= t) for i, k, t in moments}


def test_auc_counts_ties_one_half(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), d), rng.random() < 0.3) for g, d in (("fine", 9), ("coarse", 1)) for _ in range(300)] + [("all honest", 0.5, False)]
    got = {r["g"]: r["auc"] for r in auc_by_group(spark.createDataFrame(rows, "g string, score double, label boolean"), "g").collect()}
    assert set(got) == {"fine", "coarse"}
    for g, auc in got.items():
        bad, good = ([s for h, s, y in rows if h == g and y == label] for label in (True, False))
        assert math.isclose(auc, sum((b > h) + (b == h) / 2 for b in bad for h in good) / (len(bad) * len(good)))


def test_auc_of_odd_rows_reads_them_once(spark):
    """Rows without a group or label don't count; a missing score is below all others and NaN above them."""
    rows = [("a", None, True), ("a", 0.2, False), ("a", float("nan"), True), ("a", 0.9, None), (None, 0.1, False), (None, 0.3, True)]
    auc = auc_by_group(spark.createDataFrame(rows * 2, "g string, score double, label boolean"), "g")
    assert [tuple(r) for r in auc.collect()] == [("a", 6, 4, 0.5)]
    assert auc._jdf.queryExecution().sparkPlan().toString().count("Scan") == 1


def test_no_events_and_no_moments(spark):
    moments, events = spark.createDataFrame([(1, "a", 5)], "i int, k string, at long"), spark.createDataFrame([], "k string, at long, n long")
    assert [r["n"] for r in totals_at(moments, events, "k", "at", ["n"]).collect()] == [0]
    assert totals_at(moments.where(F.lit(False)), events, "k", "at", ["n"]).count() == 0

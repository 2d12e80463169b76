"""Fraud models: held-out quality, weekly backtest and explanations."""

import pytest
from pyspark.sql import functions as F

from fraudlane.operators import model as ML
from fraudlane.operators.scoring import FEATURE_COLUMNS
from fraudlane.plans import models


@pytest.fixture(scope="module")
def model_root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def _auc(scored):
    return ML.auc_by_group(scored.withColumn("g", F.lit(1)), "g").first()["auc"]


def test_held_out_transactions_are_ranked_well(spark, sf01, model_root):
    assert _auc(models.train_fraud_model(spark, sf01, model_root=model_root)) >= 0.80


def test_backtest_knows_nothing_of_the_week_it_scores(spark, sf01, tmp_path):
    rows = models.backtest_fraud_model(spark, sf01, out_dir=str(tmp_path))
    assert rows.count() == rows.select("tx_id").distinct().count() > 500
    assert _auc(rows) >= 0.75
    folds = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.max("trained_on").alias("n")).collect()}
    assert [folds[f] for f in sorted(folds)] == sorted(folds.values())
    assert {r["fold"] for r in spark.read.parquet(str(tmp_path / "auc")).collect()} <= set(folds)


def test_effects_tell_what_each_feature_did(spark, sf001, model_root):
    effects = models.explain_model_decisions(spark, sf001, model_root=model_root).cache()
    scores = models.score_with_model(spark, sf001, model_root=model_root).where("decision <> 'ACCEPTER'")
    assert effects.count() == len(FEATURE_COLUMNS) * scores.count() > 0
    assert effects.join(scores.withColumnRenamed("score", "_s"), "tx_id").where("score <> _s").count() == 0
    assert effects.where("NOT active AND effect <> 0").count() == 0
    assert effects.where("score - effect NOT BETWEEN 0 AND 1").count() == 0
    assert effects.where("active AND effect > 0").count() > 0

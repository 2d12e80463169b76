"""Model jobs: training sets, fitting and scoring, and model tracking tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlane.config import REJECT, REJECT_AT, REVIEW, TOPIC_PREDICTIONS, tune, work_dir
from fraudlane.functions.expressions import decide_expr, is_number
from fraudlane.operators import messages as M
from fraudlane.operators import model as ML
from fraudlane.operators.feedback import latest_verdicts
from fraudlane.operators.scoring import build_features
from fraudlane.plans.feedback import _scalar, storable_verdicts
from fraudlane.plans.ledger import unscored_new_rows
from fraudlane.sources.sinks import publish_topic, stored, write_table
from fraudlane.sources.tables import read_or_empty, read_table

DEFAULT_VERSION = "fraud-lr-v5"
BACKTEST_SCHEMA = "tx_id string, label boolean, trained_on bigint, score double, fold date"


def _examples(spark: SparkSession, root: str, cutoff: str) -> DataFrame:
    return ML.training_examples(
        read_table(spark, root, "tx_ledger"), read_table(spark, root, "client_profiles"), read_table(spark, root, "verdicts"), cutoff
    )


def build_training_set(spark: SparkSession, root: str, cutoff: str = ML.DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Labelled examples split by event time, written to a folder partitioned by split."""
    tune(spark)
    path = out_dir or work_dir(spark, "training_set")
    write_table(_examples(spark, root, cutoff), path, mode="overwrite", partition_by=["split"])
    back = spark.read.parquet(path)
    return back.select("tx_id", "split", "label", *ML.FEATURE_COLUMNS)


def train_fraud_model(spark: SparkSession, root: str, version: str = DEFAULT_VERSION, cutoff: str = ML.DEFAULT_CUTOFF,
                      model_root: str | None = None) -> DataFrame:
    """Fit on the train split, save under ``version``, return held-out test predictions."""
    tune(spark)
    model_root = model_root or work_dir(spark, "models")
    ex = _examples(spark, root, cutoff).persist()
    model = ML.fit_model(ex.where(F.col("split") == "train"))
    ML.save_model(model, model_root, version)
    reloaded = ML.load_model(model_root, version)
    test = ML.apply_model(reloaded, ex.where(F.col("split") == "test"))
    return test.select("tx_id", "label", "score", F.lit(version).alias("model_version"))


def _saved_model(spark: SparkSession, root: str, version: str, model_root: str | None) -> PipelineModel:
    """The model saved as ``version``; it is trained first where there is none yet."""
    model_root = model_root or work_dir(spark, "models")
    if not ML.model_saved(spark, model_root, version):
        train_fraud_model(spark, root, version, model_root=model_root)
    return ML.load_model(model_root, version)


def _unscored_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the transactions that a replay of the topic would store."""
    valid = M.valid_transactions(read_table(spark, root, "tx_messages"))
    return build_features(unscored_new_rows(valid, read_table(spark, root, "tx_ledger"), read_table(spark, root, "client_profiles")))


def score_with_model(spark: SparkSession, root: str, version: str = DEFAULT_VERSION, model_root: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Score the replay's new transactions with a saved model version; publish predictions.

    When no model is saved under ``model_root/version`` yet, one is trained first.
    """
    tune(spark)
    model, rows = _saved_model(spark, root, version, model_root), _unscored_features(spark, root)
    scored = ML.apply_model(model, rows)
    out = scored.select("tx_id", "score", decide_expr(F.col("score")).alias("decision"), F.lit(version).alias("model_version"))
    path = out_dir or work_dir(spark, "scored")
    write_table(out, f"{path}/scores")
    back = spark.read.parquet(f"{path}/scores")
    msgs = M.encode_messages(back.select("tx_id", "score", "decision", "model_version"))
    publish_topic(msgs.select("key", "value", "tx_id"), {"kind": "files", "root": path}, TOPIC_PREDICTIONS)
    return back


def explain_model_decisions(spark: SparkSession, root: str, version: str = DEFAULT_VERSION, model_root: str | None = None) -> DataFrame:
    """How much each feature moved the score of every new transaction that the saved model rejects or sends to review."""
    tune(spark)
    model = _saved_model(spark, root, version, model_root)
    scored = ML.apply_model(model, _unscored_features(spark, root))
    flagged = scored.where(decide_expr(F.col("score")).isin(REJECT, REVIEW)).select("tx_id", "score", *ML.FEATURE_COLUMNS)
    return ML.feature_effects(model, stored(flagged, "flagged"))


def backtest_fraud_model(spark: SparkSession, root: str, first: str = "2025-09-08T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Fit the model at the start of every week on what was known then, and score that week's transactions.

    Returns the scored examples of all weeks with their current verdicts. Each week's area under the ROC
    curve is written to ``<out>/auc``. Weeks whose training examples lack fraud or honest ones give no rows.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "backtest")
    ledger, profiles, verdicts = (read_table(spark, root, name) for name in ("tx_ledger", "client_profiles", "verdicts"))
    judged = stored(ledger.join(verdicts.select("tx_id"), "tx_id", "left_semi"), "judged-transactions")
    start, latest = datetime.fromisoformat(first), ledger.agg(F.unix_seconds(F.max("timestamp"))).first()[0]
    while latest is not None and start.timestamp() <= latest:
        end = start + timedelta(days=7)
        examples = ML.training_examples(judged.where(F.col("timestamp") < F.lit(end.isoformat()).cast("timestamp")), profiles, verdicts, start.isoformat())
        examples = stored(examples, "fold-examples")
        train = examples.where("split = 'train'")
        counts = train.agg(F.count_if("label"), F.count_if(~F.col("label"))).first()
        if all(counts):
            scored = ML.apply_model(ML.fit_model(train), examples.where("split = 'test'"))
            rows = scored.select("tx_id", "label", F.lit(sum(counts)).cast("long").alias("trained_on"), "score")
            write_table(rows, f"{out}/scores/fold={start.astimezone(timezone.utc).date()}", mode="overwrite")
        start = end
    back = read_or_empty(spark, f"{out}/scores", BACKTEST_SCHEMA).select("fold", "tx_id", "label", "trained_on", "score")
    write_table(ML.auc_by_group(back, "fold"), f"{out}/auc", mode="overwrite")
    return back


def _judged_predictions(spark: SparkSession, root: str) -> DataFrame:
    p = ML.dedupe_predictions(read_table(spark, root, "prediction_log"))
    cur = latest_verdicts(read_table(spark, root, "verdicts")).select("tx_id", F.col("is_fraud").alias("label"))
    return p.join(cur, "tx_id", "inner")


def evaluate_model_versions(spark: SparkSession, root: str, threshold: float = REJECT_AT) -> DataFrame:
    """Confusion counts, precision and recall of each model version against current verdicts."""
    tune(spark)
    j = _judged_predictions(spark, root)
    pred = F.col("score") >= F.lit(threshold)
    lab = F.col("label")
    out = j.groupBy("model_version").agg(
        F.count_if(pred & lab).alias("tp"), F.count_if(pred & ~lab).alias("fp"),
        F.count_if(~pred & ~lab).alias("tn"), F.count_if(~pred & lab).alias("fn"),
    )
    return out.withColumns(
        {
            "precision": F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")),
            "recall": F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")),
        }
    )


def model_auc_by_version(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of each model version's scores against current verdicts."""
    tune(spark)
    return ML.auc_by_group(_judged_predictions(spark, root), "model_version")


THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Flag volume, precision and recall of the live ledger scores at thresholds 0.05 ... 0.95.

    A single aggregation counts every threshold at once; ``stack`` unpivots it.
    """
    tune(spark)
    t = read_table(spark, root, "tx_ledger").where(is_number(F.col("score"))).select("tx_id", "score")
    cur = latest_verdicts(read_table(spark, root, "verdicts")).select("tx_id", F.col("is_fraud").alias("label"))
    j = t.join(cur, "tx_id", "left")
    lab = F.col("label").isNotNull()
    aggs = [F.count_if(lab & F.col("label")).alias("_frauds")]
    for i, th in enumerate(THRESHOLDS):
        hit = F.col("score") >= F.lit(th)
        aggs += [F.count_if(hit).alias(f"f{i}"), F.count_if(hit & lab).alias(f"l{i}"), F.count_if(hit & lab & F.col("label")).alias(f"t{i}")]
    wide = j.agg(*aggs)
    items = ", ".join(f"CAST({th} AS DOUBLE), f{i}, l{i}, t{i}" for i, th in enumerate(THRESHOLDS))
    long = wide.selectExpr("_frauds", f"stack({len(THRESHOLDS)}, {items}) as (threshold, flagged, labelled_flagged, tp)")
    return long.select(
        "threshold", "flagged", "labelled_flagged", "tp",
        F.try_divide(F.col("tp"), F.col("labelled_flagged")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("_frauds")).alias("recall"),
    )


def shadow_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every model version's scores against the live scores stored in the ledger."""
    tune(spark)
    p = ML.dedupe_predictions(read_table(spark, root, "prediction_log"))
    t = read_table(spark, root, "tx_ledger").where(is_number(F.col("score"))).select("tx_id", F.col("score").alias("_live"))
    j = p.join(t, "tx_id", "inner")
    agree = decide_expr(F.col("score")) == decide_expr(F.col("_live"))
    return j.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.col("score") - F.col("_live")).alias("mean_diff"),
        F.avg(agree.cast("double")).alias("agree_share"),
    )


def score_drift_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean score, volume and share of low scores per model version."""
    tune(spark)
    p = ML.dedupe_predictions(read_table(spark, root, "prediction_log"))
    return p.groupBy("model_version", F.date_trunc("hour", "scored_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("score").alias("mean_score"),
        F.avg((F.col("score") < F.lit(0.05)).cast("double")).alias("low_share"),
    )


def retrain_with_new_verdicts(spark: SparkSession, root: str, live_version: str | None = None, new_version: str | None = None,
                              cutoff: str = ML.DEFAULT_CUTOFF, model_root: str | None = None) -> DataFrame:
    """Refit on every verdict so far and publish the fit as a new version if it beats the live one.

    The live version is the one whose latest scores the ledger holds. Both are
    compared on the held-out rows that it scored (event time at or after
    ``cutoff``, current verdicts). The candidate is saved only when it wins, or where there is no
    live version yet; one that scored none of these rows is not replaced.
    Returns one row describing the decision.
    """
    tune(spark)
    model_root = model_root or work_dir(spark, "models")
    preds = ML.dedupe_predictions(read_table(spark, root, "prediction_log"))
    if live_version is None:
        stored = read_table(spark, root, "tx_ledger").select("tx_id", F.col("score").alias("_stored"))
        used = preds.join(stored, "tx_id").where(F.col("score") == F.col("_stored"))
        live_version = _scalar(used.groupBy("model_version").agg(F.max("scored_at").alias("m")).orderBy(F.desc("m")).select("model_version"))
    new_version = new_version or f"{live_version or 'model'}-retrained"
    ex = ML.training_examples(read_table(spark, root, "tx_ledger"), read_table(spark, root, "client_profiles"),
                              read_table(spark, root, "verdicts"), cutoff, train_label="current")
    train = ex.where(F.col("split") == "train")
    test = ex.where(F.col("split") == "test").persist()
    model = ML.fit_model(train)
    cand = ML.apply_model(model, test).select("tx_id", "label", "score", F.lit("candidate").alias("g"))
    live = test.select("tx_id", "label").join(preds.where(F.col("model_version") == F.lit(live_version)).select("tx_id", "score"), "tx_id")
    live = live.select("tx_id", "label", "score", F.lit("live").alias("g"))
    if live_version is not None:
        cand = cand.join(live.select("tx_id"), "tx_id", "left_semi")
    aucs = {r["g"]: (r["auc"], r["labelled"]) for r in ML.auc_by_group(cand.unionByName(live), "g").collect()}
    cand_auc, n = aucs.get("candidate", (None, 0))
    live_auc, live_n = aucs.get("live", (None, 0))
    publish = cand_auc is not None and (live_auc is None or cand_auc > live_auc)
    if publish:
        ML.save_model(model, model_root, new_version)
    row = [(new_version, live_version, cand_auc, live_auc, int(n or 0), int(live_n or 0), bool(publish))]
    return spark.createDataFrame(
        row, "candidate_version string, live_version string, candidate_auc double, live_auc double, test_rows long, live_rows long, published boolean"
    )


def refresh_training_examples(spark: SparkSession, root: str, cutoff: str = ML.DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Fold newly arrived verdicts into the stored examples, one row per ``tx_id``.

    New verdicts are those the verdict ingestion would store; they rank after
    the stored ones on equal ``labeled_at``. Stored examples keep their features and take the current
    label (an upsert by ``tx_id``), and only transactions judged for the first time are featured; folding the
    same verdicts again changes nothing.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "examples")
    ledger = read_table(spark, root, "tx_ledger")
    profiles = read_table(spark, root, "client_profiles")
    stored_v = read_table(spark, root, "verdicts")
    write_table(ML.training_examples(ledger, profiles, stored_v, cutoff), f"{out}/v1", mode="overwrite", partition_by=["split"])
    old = spark.read.parquet(f"{out}/v1")
    decoded = M.decode_verdicts(read_table(spark, root, "verdict_feed")).where("valid")
    start = _scalar(stored_v.agg(F.max("id"))) or 0
    # Examples come from stored transactions, so verdicts on others can wait.
    new_v = storable_verdicts(decoded, ledger.select("tx_id"), stored_v, int(start))
    all_v = stored(stored_v.select("id", "tx_id", "labeled_by", "labeled_at", "is_fraud").unionByName(new_v), "all-verdicts")
    labels = latest_verdicts(all_v).select("tx_id", F.col("is_fraud").alias("label"))
    relabelled = old.drop("label").join(labels, "tx_id")
    unseen = ledger.join(labels, "tx_id", "left_semi").join(old.select("tx_id"), "tx_id", "left_anti")
    added = ML.training_examples(unseen, profiles, all_v, cutoff, train_label="current")
    write_table(relabelled.unionByName(added), f"{out}/v2", mode="overwrite", partition_by=["split"])
    return spark.read.parquet(f"{out}/v2").select("tx_id", "split", "label")


# Reference SQL (DuckDB, over views named like the tables) stating what each query returns.

JUDGED_PREDICTIONS_CTE = """
p AS (
  SELECT tx_id, model_version, arg_max(score, scored_at) AS score FROM prediction_log
  WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan' GROUP BY ALL),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) AS rn
    FROM verdicts WHERE tx_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT p.*, c.is_fraud AS label FROM p JOIN cur c ON p.tx_id = c.tx_id)
"""

EVALUATE_MODEL_VERSIONS_SQL = "WITH" + JUDGED_PREDICTIONS_CTE + """
SELECT model_version,
       count(*) FILTER (WHERE score >= 0.7 AND label) AS tp, count(*) FILTER (WHERE score >= 0.7 AND NOT label) AS fp,
       count(*) FILTER (WHERE score < 0.7 AND NOT label) AS tn, count(*) FILTER (WHERE score < 0.7 AND label) AS fn,
       CASE WHEN count(*) FILTER (WHERE score >= 0.7) > 0
            THEN count(*) FILTER (WHERE score >= 0.7 AND label) / count(*) FILTER (WHERE score >= 0.7) END AS precision,
       CASE WHEN count(*) FILTER (WHERE label) > 0
            THEN count(*) FILTER (WHERE score >= 0.7 AND label) / count(*) FILTER (WHERE label) END AS recall
FROM j GROUP BY model_version
"""

MODEL_AUC_BY_VERSION_SQL = "WITH" + JUDGED_PREDICTIONS_CTE + """,
r AS (SELECT model_version, label,
             rank() OVER (PARTITION BY model_version ORDER BY score)
             + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS avg_rank FROM j)
SELECT model_version, count(*) AS labelled, count(*) FILTER (WHERE label) AS frauds,
       (sum(avg_rank) FILTER (WHERE label) - count(*) FILTER (WHERE label) * (count(*) FILTER (WHERE label) + 1) / 2.0)
       / (count(*) FILTER (WHERE label) * count(*) FILTER (WHERE NOT label)) AS auc
FROM r GROUP BY model_version HAVING count(*) FILTER (WHERE label) > 0 AND count(*) FILTER (WHERE NOT label) > 0
"""

THRESHOLD_SWEEP_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) AS rn
    FROM verdicts WHERE tx_id IS NOT NULL) WHERE rn = 1),
s AS (SELECT t.score, c.is_fraud AS label FROM tx_ledger t LEFT JOIN cur c ON t.tx_id = c.tx_id
      WHERE t.score IS NOT NULL AND lower(CAST(t.score AS VARCHAR)) <> 'nan'),
th AS (SELECT round(i * 0.05, 2) AS threshold FROM range(1, 20) r(i))
SELECT th.threshold, count(*) FILTER (WHERE s.score >= th.threshold) AS flagged,
       count(*) FILTER (WHERE s.score >= th.threshold AND s.label IS NOT NULL) AS labelled_flagged,
       count(*) FILTER (WHERE s.score >= th.threshold AND s.label) AS tp,
       count(*) FILTER (WHERE s.score >= th.threshold AND s.label)
         / nullif(count(*) FILTER (WHERE s.score >= th.threshold AND s.label IS NOT NULL), 0) AS precision,
       count(*) FILTER (WHERE s.score >= th.threshold AND s.label) / nullif(count(*) FILTER (WHERE s.label), 0) AS recall
FROM th, s GROUP BY th.threshold
"""

DECIDE_SQL = "CASE WHEN {s} >= 0.7 THEN 'REJETER' WHEN {s} >= 0.3 THEN 'VÉRIFIER' ELSE 'ACCEPTER' END"

SHADOW_MODEL_COMPARISON_SQL = """
WITH p AS (
  SELECT tx_id, model_version, arg_max(score, scored_at) AS score FROM prediction_log
  WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan' GROUP BY ALL)
SELECT p.model_version, count(*) AS pairs, avg(p.score - t.score) AS mean_diff,
       avg(CASE WHEN {a} = {b} THEN 1.0 ELSE 0.0 END) AS agree_share
FROM p JOIN tx_ledger t ON p.tx_id = t.tx_id
WHERE t.score IS NOT NULL AND lower(CAST(t.score AS VARCHAR)) <> 'nan' GROUP BY p.model_version
""".format(a=DECIDE_SQL.format(s="p.score"), b=DECIDE_SQL.format(s="t.score"))

SCORE_DRIFT_BY_VERSION_SQL = """
WITH p AS (
  SELECT tx_id, model_version, arg_max(score, scored_at) AS score, max(scored_at) AS scored_at FROM prediction_log
  WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan' GROUP BY tx_id, model_version)
SELECT model_version, date_trunc('hour', timezone('UTC', scored_at)) AS hour, count(*) AS predictions, avg(score) AS mean_score,
       avg(CASE WHEN score < 0.05 THEN 1.0 ELSE 0.0 END) AS low_share
FROM p GROUP BY ALL
"""

"""Training examples, model fitting and scoring with MLlib.

The scorer contract is ``DataFrame -> DataFrame`` adding ``score`` in [0, 1];
both the fixed rules and a saved MLlib pipeline satisfy it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlane.functions.expressions import is_number
from fraudlane.operators.feedback import _recency
from fraudlane.operators.scoring import FEATURE_COLUMNS, build_features, enrich_transactions
from fraudlane.operators.totals import value_band
from fraudlane.sources.tables import read_or_empty

DEFAULT_CUTOFF = "2025-09-22T00:00:00Z"


def labels_at(verdicts: DataFrame, cutoff: str) -> DataFrame:
    """Per ``tx_id``: the current verdict and the verdict as of ``cutoff``, in one aggregation."""
    v = verdicts.where(F.col("tx_id").isNotNull())
    key = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_recency())], "is_fraud")
    before = F.col("labeled_at") <= F.lit(cutoff).cast("timestamp")
    return v.groupBy("tx_id").agg(
        F.max(key)["is_fraud"].alias("current_label"), F.max(F.when(before, key))["is_fraud"].alias("asof_label")
    )


def training_examples(ledger: DataFrame, profiles: DataFrame, verdicts: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                      train_label: str = "asof") -> DataFrame:
    """Labelled, featured ledger rows split by event time.

    Rows before ``cutoff`` are ``train`` and, with ``train_label="asof"``, use
    only verdicts given by then (``"current"`` uses the current verdict for
    them too); later rows are ``test`` with the current verdict. Uses the
    stored profile table as seeded, so no label leaks into ``fraud_history``.
    """
    t = ledger.where(F.col("timestamp").isNotNull()).select("tx_id", "client_id", "amount", "country", "merchant_cat", "timestamp")
    feats = build_features(enrich_transactions(t, profiles))
    labelled = feats.join(labels_at(verdicts, cutoff), "tx_id", "inner")
    train = F.col("timestamp") < F.lit(cutoff).cast("timestamp")
    out = labelled.withColumns(
        {"split": F.when(train, "train").otherwise("test"), "label": F.when(train & F.lit(train_label == "asof"), F.col("asof_label")).otherwise(F.col("current_label"))}
    ).where(F.col("label").isNotNull())
    return out.select("tx_id", "split", "label", *FEATURE_COLUMNS)


def feature_vector_input(df: DataFrame) -> DataFrame:
    return df.withColumns({f"_x_{c}": F.col(c).cast("double") for c in FEATURE_COLUMNS})


def fit_model(train: DataFrame, max_iter: int = 100, reg: float = 0.02) -> PipelineModel:
    """Logistic regression on the rule features (booleans as 0/1), standardised.

    ``reg`` keeps the weights of rare flags small when there are few labelled transactions.
    """
    assembler = VectorAssembler(inputCols=[f"_x_{c}" for c in FEATURE_COLUMNS], outputCol="_features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob", rawPredictionCol="_raw",
                            predictionCol="_pred", maxIter=max_iter, regParam=reg)
    data = feature_vector_input(train).withColumn("_label", F.col("label").cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def apply_model(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``score`` = the model's probability of fraud; the model runs on the executors."""
    scored = model.transform(feature_vector_input(features))
    extra = [c for c in scored.columns if c.startswith("_x_") or c in ("_features", "_raw", "_pred", "_prob")]
    return scored.withColumn("score", vector_to_array(F.col("_prob"))[1]).drop(*extra)


def model_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/{version}"


def save_model(model: PipelineModel, root: str, version: str) -> str:
    path = model_path(root, version)
    model.write().overwrite().save(path)
    return path


def model_saved(spark: SparkSession, root: str, version: str) -> bool:
    """Whether ``version`` was published; any fault but a missing folder is raised."""
    return bool(read_or_empty(spark, f"{model_path(root, version)}/metadata", "value string", "text").take(1))


def load_model(root: str, version: str) -> PipelineModel:
    return PipelineModel.load(model_path(root, version))


def dedupe_predictions(predictions: DataFrame) -> DataFrame:
    """One score per ``tx_id`` and version: valid scores only, latest ``scored_at`` wins."""
    p = predictions.where(is_number(F.col("score")))
    best = F.max(F.struct("scored_at", "score"))
    return p.groupBy("tx_id", "model_version").agg(best.alias("_b")).select(
        "tx_id", "model_version", F.col("_b.score").alias("score"), F.col("_b.scored_at").alias("scored_at")
    )


def auc_by_group(scored: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group (Mann-Whitney, ties count one half).

    Rows are first counted per distinct score. The honest ones below a score are those in lower bands of scores
    plus those below it in its own band, so no task puts all scores of a group in order. The first part is the same for
    a whole band and is added to the band's sum, which needs no second look at its scores. Rows without a group don't count.
    """
    per = scored.where(F.col(group).isNotNull()).groupBy(group, value_band(F.col(score)).alias("_band"), score).agg(
        F.count_if(F.col(label)).alias("_pos"), F.count_if(~F.col(label)).alias("_neg")
    )
    inside = Window.partitionBy(group, "_band").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    bands = per.withColumn("_below", below).groupBy(group, "_band").agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"), F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * F.lit(0.5))).alias("_u")
    )
    before = Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_neg").over(before), F.lit(0))
    out = bands.withColumn("_lower", lower).groupBy(group).agg(
        F.sum("_pos").alias("frauds"), F.sum("_neg").alias("_n"), F.sum(F.col("_u") + F.col("_pos") * F.col("_lower")).alias("_u")
    )
    out = out.where((F.col("frauds") > 0) & (F.col("_n") > 0))
    return out.select(group, (F.col("frauds") + F.col("_n")).cast("long").alias("labelled"), F.col("frauds").cast("long").alias("frauds"),
                      (F.col("_u") / (F.col("frauds") * F.col("_n"))).alias("auc"))


def feature_effects(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """How much each feature moved a score: ``scored`` holds ``tx_id``, ``score`` and the features that ``model`` scored.

    One row per transaction and feature. ``effect`` is the score minus what the same model gives with only this feature set to false or 0.
    """
    kinds = dict(scored.dtypes)
    off = {c: F.lit(0).cast(kinds[c]) for c in FEATURE_COLUMNS}
    variants = F.array(*[
        F.struct(F.lit(f).alias("feature"), (F.col(f).cast("double") != 0).alias("active"), *[(off[c] if c == f else F.col(c)).alias(c) for c in FEATURE_COLUMNS])
        for f in FEATURE_COLUMNS
    ])
    without = apply_model(model, scored.select("tx_id", F.col("score").alias("_with"), F.inline(variants)))
    return without.select("tx_id", "feature", F.col("_with").alias("score"), "active", (F.col("_with") - F.col("score")).alias("effect"))

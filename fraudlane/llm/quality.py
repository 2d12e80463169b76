"""Text quality by positive-unlabelled learning.

Trusted good documents and unlabelled web text are all it learns from. The share of good documents
in web text is estimated first; an additive logistic model then minimises the non-negative unbiased
risk: errors on trusted positives, plus what the unlabelled text says about negatives once the
positives' part is taken off, which is never allowed below zero.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import share
from fraudlane.llm.stopwords import STOP_WORDS
from fraudlane.sources.sinks import stored

FEATURES = (
    "log_length", "letters", "upper", "digits", "spaces", "sentence_marks", "other_marks", "word_length",
    "distinct_words", "repeated_words", "distinct_lines", "stop_words", "line_length",
)
#: Cut points per feature; the model gives every interval its own weight.
CUTS = 12
#: Penalty on the weights.
RIDGE = 1e-4

_BYTES = np.zeros((256, 6))
for _b in range(256):
    _c = chr(_b)
    _kind = (
        0 if _b >= 128 or _c.isalpha() else 2 if _c.isdigit() else 3 if _c.isspace() else 4 if _c in ".,;:!?'\"()-" else 5
    )
    _BYTES[_b, _kind] = 1
    _BYTES[_b, 1] = _b < 128 and _c.isupper()


def text_features(text: str | None) -> list[float]:
    """Measures of the whole text, in the order of ``FEATURES``; a null text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), text.split("\n")
    size, n = max(1, len(raw)), max(1, len(words))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _BYTES / size
    return [
        math.log1p(len(raw)),
        *shares,
        len(text) / n,
        math.log1p(len(set(words))) / math.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        sum(map(STOP_WORDS.__contains__, words)) / n,
        math.log1p(len(text) / len(lines)),
    ]


@dataclass
class QualityModel:
    cuts: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def intervals(self, features: np.ndarray) -> np.ndarray:
        """Position of every value's weight in ``weights``."""
        width = self.cuts.shape[1] + 1
        return np.stack([np.searchsorted(c, f, side="right") + i * width for i, (c, f) in enumerate(zip(self.cuts, features.T, strict=True))], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        z = self.weights[self.intervals(features)].sum(1) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _descend(x: np.ndarray, gradient, size: int, rounds: int, rate: float, ridge: float) -> tuple[np.ndarray, float]:
    """Adam over interval weights; ``gradient(z)`` gives the risk's slope at each row's score ``z``."""
    theta = np.zeros(size + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        g = gradient(theta[x].sum(1) + theta[-1])
        slope = np.append(np.bincount(x.ravel(), np.repeat(g, x.shape[1]), size), g.sum()) + ridge * np.append(theta[:-1], 0)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return theta[:-1], float(theta[-1])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in the unlabelled scores.

    Above any cut, positives make up at most the share that the unlabelled rows show there, so the
    smallest ratio of the two tails bounds the prior; a margin for sampling error keeps cuts with few
    rows from deciding it.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.98, 50))
    tail = lambda s: 1 - np.searchsorted(np.sort(s), cuts, side="left") / len(s)
    noise = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((tail(unlabelled) + noise) / np.maximum(tail(positive), 1e-9))
    return float(np.clip(tail(unlabelled)[best] / max(tail(positive)[best], 1e-9), 0.01, 0.99))


def feature_cuts(features: np.ndarray) -> np.ndarray:
    """Cut points of every feature, with as many documents between any two."""
    return np.quantile(features, np.linspace(0, 1, CUTS + 2)[1:-1], axis=0).T


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, cuts: np.ndarray, rounds: int = 400) -> QualityModel:
    """Model from the features of trusted positives and of unlabelled documents."""
    model = QualityModel(cuts, np.zeros(cuts.shape[0] * (CUTS + 1)), 0.0, 0.5)
    x = model.intervals(np.concatenate([positive, unlabelled]))
    n, u, size = len(positive), len(unlabelled), len(model.weights)

    def apart(z: np.ndarray, n: int, u: int) -> np.ndarray:
        return np.concatenate([(_sigmoid(z[:n]) - 1) / max(1, n), _sigmoid(z[n:]) / max(1, u)])

    # Each half is scored by weights fitted on the other one.
    z = np.zeros(n + u)
    half = np.arange(n + u) % 2 == 1
    for part in (half, ~half):
        known = part[:n].sum(), part[n:].sum()
        w, b = _descend(x[part], lambda z, k=known: apart(z, *k), size, rounds // 2, 0.05, RIDGE)
        z[~part] = w[x[~part]].sum(1) + b
    prior = estimate_prior(z[:n], z[n:])

    def non_negative(z: np.ndarray) -> np.ndarray:
        """Slope of the risk under the sigmoid loss, which no single document can dominate."""
        p = _sigmoid(z)
        slope = p * (1 - p)
        on_positives = np.concatenate([-prior * slope[:n] / n, np.zeros(u)])
        if p[n:].mean() < prior * p[:n].mean():  # the negatives' risk is never below zero
            return on_positives
        return on_positives + np.concatenate([-prior * slope[:n] / n, slope[n:] / u])

    weights, bias = _descend(x, non_negative, size, rounds, 0.05, RIDGE)
    return QualityModel(cuts, weights, bias, prior)


def features_of(text: Column) -> Column:
    """``text_features`` of every whole text."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return measure(text)


def _matrices(part: pd.DataFrame) -> list[np.ndarray]:
    """Features of a part's trusted and unlabelled documents, in the order in which they were read."""
    part = part.sort_values("place")
    return [np.array(part.loc[part["trusted"] == kind, "features"].tolist(), dtype=float).reshape(-1, len(FEATURES)) for kind in (True, False)]


def fit_quality(
    trusted: DataFrame, web: DataFrame, text_col: str = "text", part_rows: int = 20_000, features_col: str | None = None,
) -> QualityModel | None:
    """Fit on all trusted good documents and all unlabelled ones; None if either table is empty.

    ``features_col``, if named, holds the texts' ``features_of`` in both tables, which then need no text.

    They are dealt at random into parts of about ``part_rows`` of either kind. Each part gets a model over the same cut
    points, and the mean of their weights, one for every interval of a feature, is the mean of what they say. The rarer
    kind is put into several parts where it would be too thin.
    """
    features = F.col(features_col) if features_col else features_of(F.col(text_col))
    measured = [df.select(F.lit(kind).alias("trusted"), features.alias("features")) for kind, df in ((True, trusted), (False, web))]
    found = stored(measured[0].unionByName(measured[1]).withColumn("place", F.monotonically_increasing_id()), "quality-features")
    sizes = {row["trusted"]: row["count"] for row in found.groupBy("trusted").count().collect()}
    if len(sizes) < 2:
        return None
    parts = math.ceil(max(sizes.values()) / part_rows)
    copies = {kind: min(parts, math.ceil(parts * part_rows / 4 / n)) for kind, n in sizes.items()}
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("trusted"), copies[True]).otherwise(copies[False])))
    dealt = found.select("*", copy.alias("copy")).withColumn("part", F.pmod(F.xxhash64("place") % parts + F.col("copy"), F.lit(parts)))
    dealt = dealt.drop("copy").repartition(parts, "part").groupBy("part")

    def cut(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cuts": [feature_cuts(np.concatenate(_matrices(part))).ravel()]})

    cuts = np.median(np.stack(dealt.applyInPandas(cut, "cuts array<double>").toPandas()["cuts"]), axis=0).reshape(len(FEATURES), CUTS)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        model = fit_positive_unlabelled(*_matrices(part), cuts)
        return pd.DataFrame({"part": part["part"].iloc[:1], "weights": [model.weights], "bias": model.bias, "prior": model.prior})

    models = dealt.applyInPandas(fit, "part bigint, weights array<double>, bias double, prior double").toPandas().sort_values("part")
    return QualityModel(cuts, np.mean(np.stack(models["weights"]), axis=0), float(models["bias"].mean()), float(models["prior"].mean()))


def with_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance from 0 to 1 that each whole text is good.

    A null text is scored as an empty one; without a model every document gets 0.5. An existing
    column of the score's name is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(shared.value.score(rows), dtype=float)

    return docs.withColumn(score_col, score(F.col(text_col)))

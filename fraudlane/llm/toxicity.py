"""Toxic spans by a linear-chain conditional random field.

Every word of a text is tagged toxic or clean. The field is trained on labelled tokens, which come from
labelled documents: a word of a toxic document counts as toxic if it, or the way it begins, is found
in toxic documents far more often than chance allows. Forward-backward passes give each word's chance
of being toxic; their sum and number give the document's score, and the likely ones the offending spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import sample_at_most, share

#: Hash buckets of word features.
BUCKETS = 1 << 18
#: Lengths of the word beginnings used as features, beside the whole word.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Log-likelihood ratio from which a feature is tied to toxic documents (chance: under 1 in 10,000).
TIED = 16.0
#: Words in a training sequence, and word scores a task remembers.
SEQUENCE, REMEMBERED = 64, 1 << 20
_EDGES = ".,;:!?\"'()[]{}<>%$#&*|-_/\\"


def word_features(word: str) -> list[int]:
    """Buckets of a word and of its beginnings; shorter words repeat the whole word's bucket."""
    word = word.lower().strip(_EDGES)
    whole = crc32(word.encode("utf-8", "replace")) % BUCKETS
    return [whole] + [crc32(word[:k].encode("utf-8", "replace"), 1) % BUCKETS if len(word) > k else whole for k in BEGINNINGS]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # log-odds of toxic per feature bucket
    bias: float
    steps: np.ndarray  # log potentials [from, to]
    curve: np.ndarray  # from document measures to log-odds


def forward_backward(odds: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ratios toxic to clean of the forward and backward sums, and each word's chance of being toxic.

    ``odds`` holds the chains end to end. All chains advance together, the longest first, so that the
    work is one pass over the words however their lengths differ.
    """
    t = np.exp(steps)
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    first = (np.cumsum(lengths) - lengths)[order]
    forward, backward = odds.copy(), np.ones_like(odds)
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for i in range(1, longest):
        at = first[: active[i]] + i
        r = forward[at - 1]
        forward[at] *= np.minimum((t[0, 1] + r * t[1, 1]) / (t[0, 0] + r * t[1, 0]), 1e30)
    for i in range(longest - 2, -1, -1):
        at = first[: active[i + 1]] + i
        q = odds[at + 1] * backward[at + 1]
        backward[at] = (t[1, 0] + q * t[1, 1]) / (t[0, 0] + q * t[0, 1])
    both = forward * backward
    return forward, backward, both / (1 + both)


def document_measures(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: logs of the expected number of toxic words and of their share, and 1.

    Words that are hardly toxic count as clean, or their small chances would add up in a long text.
    """
    sums = np.bincount(np.repeat(np.arange(len(lengths)), lengths), np.where(chances >= 0.1, chances, 0.0), len(lengths))
    return np.stack([np.log(sums + 0.05), np.log((sums + 0.05) / (lengths + 10.0)), np.ones(len(lengths))], 1)


def _tied_features(features: np.ndarray, words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Whether each bucket is found in toxic documents far more often than in others."""
    seen = np.zeros((2, BUCKETS))
    for own, label in zip(words, toxic, strict=True):
        seen[int(label), np.unique(features[np.unique(own)])] += 1
    n = np.array([[np.sum(toxic == 0)], [np.sum(toxic == 1)]], float)
    p, pooled = seen / np.maximum(n, 1), seen.sum(0) / n.sum()
    log = lambda a, b: a * np.log(np.maximum(b, 1e-12))
    ratio = 2 * (log(seen, p) + log(n - seen, 1 - p) - log(seen, pooled) - log(n - seen, 1 - pooled)).sum(0)
    return (ratio >= TIED) & (p[1] >= 10 * p[0])


def train(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> ToxicityModel:
    """Fit on whole labelled texts held in memory."""
    index: dict[str, int] = {}
    words = [np.fromiter((index.setdefault(w, len(index)) for w in t.split()), np.int32) for t in texts]
    features = np.array([word_features(w) for w in index], np.int32).reshape(-1, 1 + len(BEGINNINGS))
    marked = _tied_features(features, words, toxic)[features].any(1)
    tokens = np.concatenate([np.zeros(0, np.int32), *words])
    lengths = np.array([len(w) for w in words])
    tags = marked[tokens] & (np.repeat(toxic, lengths) == 1)

    pieces = np.concatenate([np.append(np.full(n // SEQUENCE, SEQUENCE), n % SEQUENCE) for n in lengths] or [np.zeros(0, int)])
    pieces = pieces[pieces > 0]
    follows = np.ones(len(tokens), bool)
    follows[np.cumsum(pieces) - pieces] = False
    pair = np.flatnonzero(follows)
    steps_seen = np.bincount(2 * tags[pair - 1] + tags[pair], minlength=4).reshape(2, 2) if len(pair) else np.zeros((2, 2))
    theta = np.zeros(BUCKETS + 5)
    theta[BUCKETS] = -4.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        steps = theta[BUCKETS + 1 :].reshape(2, 2)
        odds = np.exp(np.clip(theta[features].sum(1) + theta[BUCKETS], -30, 30))[tokens]
        forward, backward, chance = forward_backward(odds, pieces, steps)
        miss = np.bincount(tokens, chance - tags, len(index))
        t, r, q = np.exp(steps), forward[pair - 1], odds[pair] * backward[pair]
        ways = np.array([np.full(len(pair), t[0, 0]), t[0, 1] * q, t[1, 0] * r, t[1, 1] * r * q])
        expected = (ways / ways.sum(0)).sum(1).reshape(2, 2)
        slope = np.concatenate([
            np.bincount(features.ravel(), np.repeat(miss, features.shape[1]), BUCKETS), [miss.sum()], (expected - steps_seen).ravel(),
        ]) / max(1, tags.sum()) + 1e-3 * theta
        slope[BUCKETS] -= 1e-3 * theta[BUCKETS]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta -= 0.2 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-8)
    model = ToxicityModel(theta[:BUCKETS].astype(np.float32), float(theta[BUCKETS]), theta[BUCKETS + 1 :].reshape(2, 2), np.zeros(3))
    odds = np.exp(np.clip(theta[features].sum(1) + theta[BUCKETS], -30, 30))[tokens]
    x = document_measures(forward_backward(odds, lengths, model.steps)[2], lengths)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ model.curve, -30, 30)))
        model.curve -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (p - toxic) + 0.1 * model.curve)
    return model


class _WordOdds(dict):
    """Odds of each word as it stands in a text, computed when first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights, self.bias = model.weights.tolist(), model.bias
        self.plain: dict[str, float] = {}

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
            self.plain.clear()
        plain = word.lower().strip(_EDGES)
        odds = self.plain.get(plain)
        if odds is None:
            score = self.bias + sum(map(self.weights.__getitem__, word_features(plain)))
            odds = self.plain[plain] = exp(min(30.0, max(-30.0, score)))
        self[word] = odds
        return odds


def _spans(text: str, likely: np.ndarray) -> list[list[int]]:
    """Start and end offsets of the likely toxic words; neighbours make one span."""
    out: list[list[int]] = []
    last = -2
    for i, word in enumerate(re.finditer(r"\S+", text)):
        if likely[i]:
            if last == i - 1:
                out[-1][1] = word.end()
            else:
                out.append([word.start(), word.end()])
            last = i
    return out


def tag_texts(texts: list[str], model: ToxicityModel, odds: _WordOdds) -> tuple[np.ndarray, list[list[list[int]]]]:
    """Score of each text and its offending spans."""
    words = [np.fromiter(map(odds.__getitem__, t.split()), np.float64) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    chances = forward_backward(np.concatenate([np.zeros(0), *words]), lengths, model.steps)[2]
    scores = 1 / (1 + np.exp(-np.clip(document_measures(chances, lengths) @ model.curve, -30, 30)))
    likely, ends = chances >= 0.5, np.cumsum(lengths)
    return scores, [
        _spans(t, own) if own.any() else [] for t, own in ((t, likely[e - n : e]) for t, e, n in zip(texts, ends, lengths, strict=True))
    ]


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 4000, sample_chars: int = 50_000_000) -> ToxicityModel | None:
    """Fit on the whole texts of about ``sample_rows`` labelled documents at most, or fewer if they are long.

    No text of over a thousandth of ``sample_chars`` is learnt from, and together they have about that many characters at most.
    None if they do not hold both labels.
    """
    usable = labelled.where(F.col(label_col).isin(0, 1) & (F.length(F.coalesce(text_col, F.lit(""))) <= sample_chars // 1000))
    rows = sample_at_most(usable, key, sample_rows)
    chars = rows.agg(F.sum(F.length(text_col))).first()[0] or 0
    if chars > sample_chars:
        rows = sample_at_most(usable, key, int(sample_rows * sample_chars / chars))
    frame = rows.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")).toPandas()
    if frame["toxic"].nunique() < 2:
        return None
    return train(frame["text"].tolist(), frame["toxic"].to_numpy(int))


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", score_col: str = "score", spans_col: str = "toxic_spans") -> DataFrame:
    """``docs`` with the chance from 0 to 1 that each whole text is toxic, and its offending spans.

    A span is ``[start, end)`` in code points. A null text is scored as an empty one; without a model
    every document gets 0 and no span. Existing columns of these names are replaced.
    """
    if model is None:
        return docs.withColumns({score_col: F.lit(0.0), spans_col: F.array().cast("array<array<int>>")})
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("score double, spans array<array<int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        odds = _WordOdds(shared.value)
        for texts in batches:
            parts = [tag_texts(t.fillna("").tolist(), shared.value, odds) for _, t in texts.groupby(np.arange(len(texts)) // 2000)]
            yield pd.DataFrame({
                "score": np.concatenate([np.zeros(0), *(p[0] for p in parts)]), "spans": [s for p in parts for s in p[1]],
            })

    found = docs.withColumn("__toxicity", tag(F.col(text_col)))
    return found.withColumns({score_col: F.col("__toxicity.score"), spans_col: F.col("__toxicity.spans")}).drop("__toxicity")

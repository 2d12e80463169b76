"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import share

#: Hash buckets of n-grams; with the number of languages they fix the model's size.
BUCKETS = 1 << 16
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
#: Characters scored at a time, so that a very long text needs no more memory than others.
SLICE = 1 << 20
_STEP = np.uint32(0x9E3779B1)
_letters: np.ndarray | None = None


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters[codes]


def ngram_slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of the texts, with the text each belongs to, a slice at a time.

    Letters are lower-cased; any run of other characters is one space, as is either end. U+0000 parts the
    joined texts, so those inside a text become spaces first. No n-gram reaches into the next text.
    """
    group: list[str] = []
    first = size = 0
    for i, text in enumerate(texts):
        group.append(text.replace("\0", " "))
        size += len(text)
        if size >= SLICE or i == len(texts) - 1:
            joined = "".join(f"\0{t} " for t in group).lower()
            codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
            owner = np.cumsum(codes == 0) - 1 + first
            letter = _is_letter(codes)
            keep = letter | (codes == 0) | np.append(False, letter[:-1])
            codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint32), owner[keep]
            for at in range(0, len(codes), SLICE):
                part = codes[at : at + SLICE + LENGTHS[-1] - 1]
                most = min(SLICE, len(codes) - at)
                mixed = np.zeros(len(part), np.uint32)
                for k in range(LENGTHS[-1]):
                    mixed = (mixed[: len(part) - k] ^ part[k:]) * _STEP
                    if k + 1 in LENGTHS:
                        n = min(most, len(mixed))
                        own = owner[at : at + n]
                        inside = own == owner[at + k : at + k + n]
                        whole = mixed[:n][inside]
                        if len(whole):
                            yield (whole ^ (whole >> np.uint32(15))) * _STEP >> np.uint32(16), own[inside]
            group, first, size = [], i + 1, 0


@dataclass
class LanguageModel:
    languages: list[str]
    log_chances: np.ndarray  # [bucket, language]
    sizes: np.ndarray  # [language] counted n-grams, with the half that every bucket starts from
    usual: float = 0.0  # mean log chance of an n-gram in texts of these languages
    margin: float = np.inf  # how far below it a long text of theirs may lie

    def totals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text in each language, and its number of n-grams."""
        total, n = np.zeros((len(texts) + 1, len(self.languages))), np.zeros(len(texts) + 1)
        for buckets, owner in ngram_slices(texts):
            edges = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            total[owner[edges]] += np.add.reduceat(self.log_chances[buckets], edges, axis=0)
            n[owner[edges]] += np.diff(np.append(edges, len(owner)))
        return total[: len(texts)], n[: len(texts)]

    def mean_unlearnt(self, text: str, lang: str) -> float:
        """Mean log chance of the text's n-grams in its likeliest language, had it not been learnt as one in ``lang``."""
        own = sum(np.bincount(buckets, minlength=BUCKETS) for buckets, _ in ngram_slices([text]))
        seen, at, n = np.flatnonzero(own), self.languages.index(lang), own.sum()
        chances = self.log_chances[seen]
        others = np.maximum(np.exp(chances[:, at]) * self.sizes[at] - own[seen], 0.5)
        chances[:, at] = np.log(others / max(self.sizes[at] - n, BUCKETS / 2))
        return float((own[seen] @ chances).max() / n)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Most likely language of each text, its posterior chance, and whether the text reads like any learnt language."""
        total, n = self.totals(texts)
        best = total.argmax(1) if len(texts) else np.zeros(0, int)
        top = total.max(1, initial=-np.inf)
        n = np.maximum(n, 1)
        familiar = top / n >= self.usual - self.margin * (1 + 2 / np.sqrt(n))  # a short text says less
        return np.array(self.languages, dtype=object)[best], 1 / np.exp(total - top[:, None]).sum(1), familiar


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Count n-grams of all labelled documents; None if none has a label.

    Tasks add up their own documents, and one sum per language and bucket reaches the driver.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def scan(frames):
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets, _ in ngram_slices(texts.tolist()):
                    own += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sums = rows.mapInPandas(scan, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return None
    languages = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[sums["bucket"], np.searchsorted(languages, sums["lang"])] += sums["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(0)), counts.sum(0))


def _quantiles(values: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Quantiles of ascending ``values`` that occur ``counts`` times each, as ``np.quantile`` has them."""
    ends, place = np.cumsum(counts), shares * (counts.sum() - 1)
    low, high = (values[np.searchsorted(ends, i, side="right")] for i in (np.floor(place), np.ceil(place)))
    return low + (high - low) * (place % 1)


def calibrate(model: LanguageModel | None, docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """``model`` with the likelihood that new texts of its languages have, taken from the documents it learnt from.

    Every document is scored without what the model learnt from it. They are counted by their mean log chance in steps of a
    thousandth, so that only some thousand counts reach the driver. All but one document in a thousand lie within two thirds
    of the margin. Without labelled documents the model finds every text familiar.
    """
    if model is None:
        return None
    rows = docs.where(F.col(lang_col).isin(model.languages) & F.col(text_col).rlike(r"\p{L}"))
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("double")
    def mean_log_chance(texts: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([shared.value.mean_unlearnt(text, lang) for text, lang in zip(texts, langs, strict=True)], dtype=float)

    found = rows.groupBy(F.round(mean_log_chance(F.col(text_col), F.col(lang_col)), 3).alias("mean")).count().toPandas().sort_values("mean")
    if found.empty:
        return model
    usual, low = _quantiles(found["mean"].to_numpy(), found["count"].to_numpy(), np.array([0.5, 0.001]))
    return replace(model, usual=float(usual), margin=max(1.0, 1.5 * float(usual - low)))


def with_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score", familiar_col: str | None = None,
) -> DataFrame:
    """``docs`` with the predicted language of each whole text and its posterior chance.

    A null text, one without a letter, and any text without a model is ``und`` with chance 0. ``familiar_col``, if named, tells
    whether the text reads like any of the languages that a calibrated model has learnt; an ``und`` text doesn't.
    Existing columns of these names are replaced.
    """
    names = {lang_col: "lang", score_col: "score"} | ({familiar_col: "familiar"} if familiar_col else {})
    if model is None:
        none = {"lang": F.lit(UNKNOWN), "score": F.lit(0.0), "familiar": F.lit(False)}
        return docs.withColumns({column: none[name] for column, name in names.items()})
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("lang string, score double, familiar boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        lang, score, familiar = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if known.any():
            lang[known], score[known], familiar[known] = shared.value.predict(texts[known].tolist())
        return pd.DataFrame({"lang": lang, "score": score, "familiar": familiar})

    found = docs.withColumn("__language", predict(F.col(text_col)))
    return found.withColumns({column: F.col(f"__language.{name}") for column, name in names.items()}).drop("__language")

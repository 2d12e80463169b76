"""URL filter: explicit rules first, then the ratio of two character language models.

The models are variable-order Markov chains: the chance of a character mixes what followed its last
0 to ``ORDER`` characters, each order weighted by how much was seen there. One model knows accepted
URLs, the other rejected ones. A URL's score is the difference of their log-likelihoods per
character, turned into a probability by a logistic curve fitted on URLs the models have not seen.

What a character adds to the score depends on itself and the ``ORDER`` characters before it, its
window. Windows are counted exactly in Spark tables, so the models grow with the URLs; each block of URLs
is then joined to what its own windows add.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.sources.sinks import stored

#: Longest context in characters.
ORDER = 5
#: URLs whose windows are looked up together, in one task.
BLOCK_URLS = 2000
#: Weight of a shorter context against one observation of the longer one.
BACK_OFF = 2.0
#: Stands before and behind each URL; no character has this number.
_EDGE = 0x110000
#: Bits of a character's number; three of them fit one bigint.
_BITS = 21


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the start of a path, such as ``example.com/en/``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host) :]


DEFAULT_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Pattern of the longest rule whose host or a subdomain of it is ``host`` and whose path starts ``path``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.pattern)).otherwise(found)
    return found


def _windows(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window of every character, as two numbers of three characters each, and the URL it belongs to."""
    codes = [np.frombuffer(u.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) for u in urls]
    pad = np.full(ORDER, _EDGE, np.int64)
    stream = np.concatenate([x for c in codes for x in (pad, c, pad[:1])])
    lengths = np.array([len(c) + 1 for c in codes])
    starts = np.cumsum(lengths + ORDER) - lengths
    owner = np.repeat(np.arange(len(urls)), lengths)
    at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    first, last = ((stream[at - k - 2] << 2 * _BITS) | (stream[at - k - 1] << _BITS) | stream[at - k] for k in (3, 0))
    return first, last, owner


def _distinct(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of one character for each distinct window, in the windows' order, and the window of each character."""
    order = np.lexsort((last, first))
    new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(last[order]) != 0))
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _ending(order: int) -> tuple[Column, Column]:
    """The last ``order`` characters before a window's own, and that one."""
    kept = [(1 << _BITS * min(3, max(0, n))) - 1 for n in (order - 2, order + 1)]
    return F.col("first").bitwiseAND(F.lit(kept[0])).alias("first"), F.col("last").bitwiseAND(F.lit(kept[1])).alias("last")


def window_gains(windows: DataFrame) -> DataFrame:
    """What each window adds to a URL's score: ``first``, ``last`` and ``gain``.

    ``windows`` has ``first``, ``last`` and how often they were seen in ``rejected`` and ``accepted`` URLs,
    in any number of rows. An unseen character starts from a chance of 1 in 256.
    """
    labels = ("rejected", "accepted")
    seen = [windows]
    for order in range(ORDER, -1, -1):
        seen.append(stored(seen[-1].groupBy(*_ending(order)).agg(*(F.sum(k).alias(k) for k in labels)), "windows"))
    context = Window.partitionBy("first", F.shiftright("last", _BITS))
    known = None
    for order, counts in enumerate(reversed(seen[1:])):
        totals = counts.select("*", *(F.sum(k).over(context).alias(f"{k}_context") for k in labels))
        if known is None:
            totals = totals.withColumns({f"{k}_shorter": F.lit(1 / 256) for k in labels})
        else:
            shorter = known.select(F.col("first").alias("f"), F.col("last").alias("l"), *(F.col(f"{k}_chance").alias(f"{k}_shorter") for k in labels))
            first, last = _ending(order - 1)
            totals = totals.withColumns({"f": first, "l": last}).join(shorter, ["f", "l"])
        mixed = ((F.col(k) + BACK_OFF * F.col(f"{k}_shorter")) / (F.col(f"{k}_context") + BACK_OFF) for k in labels)
        known = totals.select("first", "last", *(c.alias(f"{k}_chance") for k, c in zip(labels, mixed, strict=True)))
    return known.select("first", "last", (F.log("accepted_chance") - F.log("rejected_chance")).alias("gain"))


def fit_curve(score: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns a score into the chance of acceptance.

    Both classes weigh the same, and a small ridge keeps the slope finite when they do not overlap.
    """
    totals = [weight[label == k].sum() for k in (0, 1)]
    if not all(totals):
        return 1.0, 0.0
    w = weight / np.where(label == 1, totals[1], totals[0])
    x, theta = np.stack([score, np.ones_like(score)]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (w * (p - label)) + 1e-3 * theta
        theta = theta - np.linalg.solve((x * (w * p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
    return float(theta[0]), float(theta[1])


def accept_chances(urls: DataFrame) -> DataFrame:
    """Chance of acceptance of each of the distinct ``urls``: ``url`` and ``accept_chance``.

    ``urls`` has ``url``, the number ``n`` of its rows and ``label``: 1 accepted, 0 rejected, -1 unknown.
    Eight tenths of the labelled URLs, by a hash of their text, are counted; the rest calibrates the
    curve through a histogram of their scores.
    """
    blocks = 1 + urls.count() // BLOCK_URLS
    hashed = F.xxhash64("url")
    dealt = urls.withColumns({"tenth": F.pmod(hashed, F.lit(10)), "block": F.pmod(F.xxhash64("url", F.lit(1)), F.lit(blocks))})

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        first, last, owner = _windows(rows["url"].tolist())
        one, number = _distinct(first, last)
        learnt = rows["n"].to_numpy() * (rows["tenth"].to_numpy() < 8)
        counts = {k: np.bincount(number, (learnt * (rows["label"].to_numpy() == label))[owner]).astype(np.int64) for label, k in enumerate(("rejected", "accepted"))}
        return pd.DataFrame({"block": rows["block"].iloc[0], "first": first[one], "last": last[one], **counts})

    windows = stored(dealt.groupBy("block").applyInPandas(scan, "block bigint, first bigint, last bigint, rejected bigint, accepted bigint"), "url-windows")
    gains = windows.select("block", "first", "last").join(window_gains(windows), ["first", "last"])

    def score(rows: pd.DataFrame, gains: pd.DataFrame) -> pd.DataFrame:
        first, last, owner = _windows(rows["url"].tolist())
        own = gains["gain"].to_numpy()[np.lexsort((gains["last"], gains["first"]))]
        sums = np.bincount(owner, own[_distinct(first, last)[1]])
        return rows[["url", "n", "label", "tenth"]].assign(score=sums / np.bincount(owner))

    scored = stored(dealt.groupBy("block").cogroup(gains.groupBy("block")).applyInPandas(score, "url string, n bigint, label int, tenth bigint, score double"), "url-scores")
    rest = scored.where("tenth >= 8 AND label >= 0").groupBy(F.round("score", 2).alias("score"), "label")
    bins = rest.agg(F.sum("n").alias("n")).toPandas()
    slope, offset = fit_curve(bins["score"].to_numpy(float), bins["label"].to_numpy(int), bins["n"].to_numpy(float))
    z = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), slope * F.col("score") + offset))
    return scored.select("url", (1 / (1 + F.exp(-z))).alias("accept_chance"))


def judge_urls(urls: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = DEFAULT_RULES, allow_from: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``accept_chance`` and ``verdict`` (allow or block).

    A rule's verdict stands. URLs that fit none are judged by the models of those that rules allow
    and block. A null URL, or one without ``://``, has an empty host and path, and the model judges
    its text. Existing columns of these names are replaced.
    """
    judged = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = [r.pattern for r in rules if r.verdict == "allow"]
    text = F.coalesce(F.col(url_col), F.lit(""))
    label = F.when(F.col("rule").isNull(), -1).when(F.col("rule").isin(allowed), 1).otherwise(0)
    texts = stored(judged.groupBy(text.alias("url")).agg(F.count("*").alias("n"), F.first(label).alias("label")), "urls")
    chances = accept_chances(texts).select(F.col("url").alias("__url"), F.col("accept_chance").alias("__chance"))
    scored = judged.withColumn("__url", text).join(chances, "__url", "left").withColumn("accept_chance", F.col("__chance")).drop("__url", "__chance")
    own = F.when(F.col("accept_chance") >= allow_from, "allow").otherwise("block")
    return scored.withColumn("verdict", F.when(F.col("rule").isNull(), own).when(F.col("rule").isin(allowed), "allow").otherwise("block"))

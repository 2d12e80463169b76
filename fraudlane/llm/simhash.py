"""Near-duplicate documents by SimHash fingerprints, searched in a vantage-point tree.

A fingerprint has 64 bits; documents link when theirs differ in few of them. The distinct
fingerprints are dealt to the leaves of a vantage-point tree: each inner node sends those within a
radius of its vantage point to one side and the rest to the other. By the triangle inequality two
fingerprints that differ in ``r`` bits can part at a node only if the inner one lies within ``r`` of
the radius, so exactly those are copied to the outer side as well, and every close pair meets in some
leaf. The tree is learnt on a bounded sample; all fingerprints pass through it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fraudlane.llm.common import sample_at_most, share
from fraudlane.llm.graph import local_roots
from fraudlane.operators.components import connected_components
from fraudlane.sources.sinks import stored

#: Fingerprints in a leaf: one task compares them with each other. A leaf of over twice as many is compared in blocks.
LEAF_ROWS = 8192
#: Fingerprints the tree is learnt on.
TREE_SAMPLE = 40_000
_SLICE = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a shingle is so many
    words joined by a space, counted as often as it occurs. A bit is 1 if it is set in over half the
    shingles' XXH64 (seed 42). A text of fewer words is one shingle; one without words has 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shape = b" ".join([b"%b"] * k)
    shingles = map(shape.__mod__, zip(*(words[i:] for i in range(k)), strict=False))
    n = len(words) - k + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        part = hashes[at : at + _SLICE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """One row per document: ``id_col`` and its fingerprint as a signed long, ``fp``."""

    def scan(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = np.fromiter((fingerprint(t.as_py(), words_per_shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=[id_col, "fp"])

    return docs.select(id_col, text_col).mapInArrow(scan, StructType([docs.schema[id_col], StructField("fp", LongType())]))


def build_tree(sample: np.ndarray, total: int, max_bits: int, leaf_rows: int, seed: int = 11) -> list[tuple]:
    """Nodes ``(vantage, radius, inner, outer)``; a child below 0 is leaf ``-1 - child``."""
    rng = np.random.default_rng(seed)
    scale = total / max(1, len(sample))
    nodes: list[tuple] = []
    leaves = 0

    def grow(points: np.ndarray) -> int:
        """A node is worth having if comparing within its two sides costs clearly less than within the whole."""
        nonlocal leaves
        if len(points) * scale > leaf_rows and len(points) >= 16:
            best = (0.85 * len(points) ** 2, None, 0)
            for vantage in rng.choice(points, 6):
                away = np.bitwise_count(points ^ vantage).astype(np.int64)
                for radius in {int(r) for r in np.quantile(away, (0.3, 0.5, 0.7))}:
                    cost = float(np.sum(away <= radius)) ** 2 + float(np.sum(away > radius - max_bits)) ** 2
                    if cost < best[0]:
                        best = (cost, vantage, radius)
            _, vantage, radius = best
            if vantage is not None:
                away = np.bitwise_count(points ^ vantage).astype(np.int64)
                at = len(nodes)
                nodes.append(())
                nodes[at] = (vantage, radius, grow(points[away <= radius]), grow(points[away > radius - max_bits]))
                return at
        leaves += 1
        return -leaves

    grow(sample)
    return nodes


def route(nodes: list[tuple], points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaf numbers and positions of ``points``, with the copies that node boundaries ask for."""
    leaves, places = [], []
    queue = [(0 if nodes else -1, np.arange(len(points)))]
    while queue:
        at, rows = queue.pop()
        if at < 0:
            leaves.append(np.full(len(rows), -1 - at))
            places.append(rows)
        elif len(rows):
            vantage, radius, inner, outer = nodes[at]
            away = np.bitwise_count(points[rows] ^ vantage).astype(np.int64)
            queue += [(inner, rows[away <= radius]), (outer, rows[away > radius - max_bits])]
    return np.concatenate(leaves), np.concatenate(places)


def _leaf_links(max_bits: int):
    """Links within one leaf, or between two blocks of a large one: each fingerprint with the smallest it reaches there."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        signed = rows["fp"].to_numpy()
        away = np.bitwise_count(signed.view(np.uint64) ^ signed.view(np.uint64)[0]).astype(np.int64)
        order = np.argsort(away, kind="stable")
        signed, away = signed[order], away[order]
        points = signed.view(np.uint64)
        low, high = np.searchsorted(away, away - max_bits), np.searchsorted(away, away + max_bits, side="right")

        def neighbours(i: int) -> np.ndarray:
            return low[i] + np.flatnonzero(np.bitwise_count(points[low[i] : high[i]] ^ points[i]) <= max_bits)

        roots = local_roots(len(points), signed, neighbours)
        linked = roots != signed
        return pd.DataFrame({"a": signed[linked], "b": roots[linked]})

    return link


def _in_blocks(dealt: DataFrame, leaf_rows: int) -> DataFrame:
    """``fp`` with the task it is compared in: a leaf, or two blocks of a leaf that the tree could not keep small."""
    large = dealt.groupBy("leaf").count().where(F.col("count") > 2 * leaf_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / leaf_rows).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    rows = dealt.join(large, "leaf", "left").withColumn("blocks", blocks).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("fp", "leaf", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def link_fingerprints(marks: DataFrame, id_col: str, max_bits: int = 2, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``marks`` (``id_col``, ``fp``) with ``component_id``, the smallest id reachable through links.

    Links run between fingerprints, so ids of any type may repeat. Null ids count as the largest.
    """
    spark = marks.sparkSession
    nodes = stored(marks.groupBy("fp").agg(F.min(id_col).alias("first_id")), "fingerprints")
    total = nodes.count()
    sample = sample_at_most(nodes, "fp", TREE_SAMPLE).select("fp").toPandas()["fp"].to_numpy(dtype=np.int64).view(np.uint64)
    tree = share(spark, build_tree(sample, total, max_bits, leaf_rows))

    def deal(frames):
        for frame in frames:
            if len(frame):
                leaf, place = route(tree.value, frame["fp"].to_numpy().view(np.uint64), max_bits)
                yield frame.iloc[place].assign(leaf=leaf)

    dealt = stored(nodes.select("fp").mapInPandas(deal, "fp bigint, leaf bigint"), "leaves")
    links = _in_blocks(dealt, leaf_rows).groupBy("leaf", "low", "high").applyInPandas(_leaf_links(max_bits), "a bigint, b bigint")
    found = connected_components(links, "a", "b").select(F.col("id").alias("fp"), F.col("component_id").alias("part"))
    placed = stored(nodes.join(found, "fp", "left").withColumn("part", F.coalesce("part", "fp")), "parts")
    parts = placed.join(placed.groupBy("part").agg(F.min("first_id").alias("component_id")), "part").select("fp", "component_id")
    return marks.join(parts, "fp")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    A null or blank text has fingerprint zero and links like any other. Equal fingerprints are
    compared once, however many documents share them. A repeated id keeps a row for each text. A row without an id
    is linked too; its group takes the smallest id among the others, and none if it has no other.
    """
    marks = stored(fingerprints(docs, id_col, text_col, words_per_shingle), "marks")
    linked = link_fingerprints(marks, id_col, max_bits)
    return linked.select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learnt that balances the bits of the vectors' binary codes. The codes are cut into pieces, one
hash table each; two vectors meet in a table if their pieces there are equal. Whole codes then decide which of those are
worth comparing, and only these vectors are fetched, to the table where each pair first met, for their exact cosine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import sample_at_most, share
from fraudlane.llm.graph import local_roots
from fraudlane.operators.components import connected_components
from fraudlane.sources.sinks import stored

#: Vectors the rotations are learnt on.
TRAIN_ROWS = 20_000
#: Chance that a pair at the cosine limit meets in no table; closer pairs are missed less often.
MISS = 0.005
#: Codes are at least this long, so that few vectors pass for partners that are none.
LEAST_BITS = 192
#: Vectors that share a bucket by chance, about.
BUCKET_ROWS = 128
#: Rows of a bucket compared in one task; larger buckets are cut into blocks of this size.
BLOCK_ROWS = 2048
#: Vectors of a length that fewer have than this are compared without an index.
DIRECT_ROWS = 2048


@dataclass
class HammingIndex:
    mean: np.ndarray
    planes: np.ndarray  # [dimension, bit]
    piece_bits: int
    tables: int
    max_bits: int  # codes further apart are no candidates

    def codes(self, units: np.ndarray) -> np.ndarray:
        """Code of every unit vector, a byte for eight bits."""
        return np.packbits((units - self.mean) @ self.planes > 0, axis=1)

    def pieces(self, codes: np.ndarray) -> np.ndarray:
        """Bucket of every code in each table."""
        bits = np.unpackbits(codes, axis=1, count=self.piece_bits * self.tables)
        return bits.reshape(len(codes), self.tables, self.piece_bits) @ (1 << np.arange(self.piece_bits))


def learn_rotation(projected: np.ndarray, rng: np.random.Generator, rounds: int = 40) -> np.ndarray:
    """Rotation of centred data that brings it closest to the corners of a cube."""
    rotation = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return rotation


def bit_differences(sample: np.ndarray, min_cosine: float, rng: np.random.Generator) -> np.ndarray:
    """Chance that a bit differs, for a pair at the cosine limit around each unit vector of the sample.

    Codes are cut about the mean, from where a pair looks further apart the more the vectors share a
    direction. Half of the partners lie towards another vector, half in any direction.
    """
    mean = sample.mean(0)
    away = np.concatenate([rng.permutation(sample), rng.standard_normal(sample.shape)])
    one = np.concatenate([sample, sample])
    away -= (away * one).sum(1, keepdims=True) * one
    length = np.linalg.norm(away, axis=1, keepdims=True)
    one, away = one[length[:, 0] > 1e-6], (away / np.maximum(length, 1e-6))[length[:, 0] > 1e-6]
    other = min_cosine * one + math.sqrt(1 - min_cosine**2) * away
    a, b = one - mean, other - mean
    cosine = (a * b).sum(1) / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-12)
    return np.append(np.arccos(np.clip(cosine, -1, 1)), math.acos(min_cosine)) / math.pi


def fit_index(sample: np.ndarray, total: int, min_cosine: float, seed: int = 5) -> HammingIndex:
    """Index for ``total`` unit vectors. Longer pieces keep buckets small as the table grows.

    The number of tables follows from the chance that a pair at the limit differs in a bit. If the
    codes need more bits than the vectors have dimensions, further rotations supply them.
    """
    rng = np.random.default_rng(seed)
    differ = np.clip(bit_differences(sample, min_cosine, rng), 1e-3, 1 - 1e-3)
    piece = int(np.clip(round(math.log2(max(2, total) / BUCKET_ROWS)), 4, 24))
    apart = 1 - (1 - differ) ** piece
    tables = 1
    while (apart**tables).mean() > MISS:
        tables += 1
    bits = 64 * math.ceil(max(LEAST_BITS, piece * tables) / 64)
    mean = sample.mean(0)
    axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(2 * sample.shape[1:]) + 1e-9 * np.eye(sample.shape[1]))[1]
    turns = [axes @ learn_rotation((sample - mean) @ axes, rng) for _ in range(math.ceil(bits / sample.shape[1]))]
    most = float(np.quantile(differ, 1 - MISS))
    spread = math.sqrt(bits * most * (1 - most))
    return HammingIndex(mean, np.concatenate(turns, 1)[:, :bits], piece, tables, math.ceil(bits * most + 4 * spread))


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_blocks(coded: DataFrame) -> DataFrame:
    """Every code in its bucket ``place`` of each table ``t``.

    Large buckets are cut into blocks, and every pair of blocks becomes a task of its own.
    """
    rows = coded.select("node", "code", F.posexplode("pieces").alias("t", "place"))
    large = coded.select(F.posexplode("pieces").alias("t", "place")).groupBy("t", "place").count().where(F.col("count") > BLOCK_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK_ROWS).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = rows.join(large, ["t", "place"], "left").withColumn("blocks", blocks).withColumn("own", own)
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "code", "t", "place", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def _close_codes(rows: pd.DataFrame, index: HammingIndex) -> np.ndarray:
    """Which rows of a bucket to compare: those in the right blocks, of like codes, that met in no earlier table."""
    codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    words, own, table = codes.view(np.uint64), rows["own"].to_numpy(), int(rows["t"].iloc[0])
    away = np.zeros((len(rows), len(rows)), np.uint16)
    for word in words.T:
        away += np.bitwise_count(word[:, None] ^ word[None, :])
    close = away <= index.max_bits
    np.fill_diagonal(close, False)
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        close &= own[:, None] != own[None, :]
    if table and close.any():
        one, other = np.nonzero(close)
        pieces = index.pieces(codes)[:, :table]
        close[one, other] = (pieces[one] != pieces[other]).all(1)
    return close


def _by_bucket(rows: pd.DataFrame):
    return (part for _, part in rows.groupby(["t", "place", "low", "high"], sort=False) if len(part) > 1)


def _links(units: np.ndarray, ids: np.ndarray, copies: np.ndarray, linked: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """Linked vectors of one task: to how many rows each links there, and the smallest vector it reaches there."""
    linked = linked & (units @ units.T >= min_cosine)
    linked |= linked.T
    some = linked.any(1)
    roots = local_roots(len(ids), ids, lambda i: np.flatnonzero(linked[i])) if some.any() else ids
    return pd.DataFrame({"node": ids[some], "n_links": (linked @ copies)[some], "root": roots[some]})


LINKS = "node bigint, n_links bigint, root bigint"


def _shard(rows: int, per_task: int) -> Column:
    """Task of a bucket, for tasks of about ``per_task`` of the given rows."""
    return F.pmod(F.xxhash64("t", "place", "low", "high"), F.lit(max(8, math.ceil(rows / per_task)))).alias("shard")


def link_indexed(nodes: DataFrame, total: int, min_cosine: float) -> DataFrame:
    """Links of the ``total`` vectors ``nodes`` (``node``, ``v``, ``copies``), all of one length: ``node``, ``n_links``, ``root``.

    Pairs never leave a task, which returns one row per linked vector.
    """
    sample = sample_at_most(nodes, "node", TRAIN_ROWS).select("v").toPandas()["v"]
    shared = share(nodes.sparkSession, fit_index(unit_vectors(sample), total, min_cosine))
    index = shared.value

    def code(frames):
        for frame in frames:
            if len(frame):
                codes = shared.value.codes(unit_vectors(frame["v"]))
                yield pd.DataFrame({"node": frame["node"], "code": [c.tobytes() for c in codes], "pieces": list(shared.value.pieces(codes))})

    def candidates(rows: pd.DataFrame) -> pd.DataFrame:
        found = [part[_close_codes(part, shared.value).any(1)] for part in _by_bucket(rows)]
        return pd.concat([rows.iloc[:0], *found])[["node", "code", "t", "place", "own", "low", "high"]]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [
            _links(unit_vectors(part["v"]), part["node"].to_numpy(), part["copies"].to_numpy(), _close_codes(part, shared.value), min_cosine)
            for part in _by_bucket(rows)
        ]
        return pd.concat([pd.DataFrame({"node": [], "n_links": [], "root": []}), *found])

    coded = stored(nodes.select("node", "v").mapInPandas(code, "node bigint, code binary, pieces array<int>"), "codes")
    placed = _in_blocks(coded)
    close = stored(placed.groupBy(_shard(total * index.tables, 200_000)).applyInPandas(candidates, placed.schema), "close-codes")
    near = close.join(nodes.select("node", "v", "copies"), "node")
    return near.groupBy(_shard(close.count(), 10_000)).applyInPandas(compare, LINKS)


def link_directly(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Links of vectors of rare lengths: all of one length (``size``) are compared in one task."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(unit_vectors(rows["v"]), rows["node"].to_numpy(), rows["copies"].to_numpy(), ~np.eye(len(rows), dtype=bool), min_cosine)

    return nodes.groupBy("size").applyInPandas(compare, LINKS)


def link_vectors(nodes: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links of ``nodes`` (``node``, ``v``, its ``size``, ``copies``) among vectors of equal length: ``node``, ``n_links``, ``root``."""
    # Few lengths can have so many vectors, so this list stays short.
    common = [(r["size"], r["count"]) for r in nodes.groupBy("size").count().where(F.col("count") >= DIRECT_ROWS).collect()]
    links = link_directly(nodes.where(~F.col("size").isin([size for size, _ in common])), min_cosine)
    for size, total in common:
        links = links.union(link_indexed(nodes.where(F.col("size") == size), total, min_cosine))
    return links


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal length link from cosine ``min_cosine``, in double precision. Vectors that are null or zero, or hold
    a null or a number that is not finite, link with nothing. Equal vectors are compared once, however many rows hold them.
    A row without an id is linked too; it is kept only if no row with an id is in its component, whose id is then null.
    """
    v = F.col(vector_col)
    sound = v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    # Two chained 64-bit hashes stand for a vector, so that equal ones are found without moving each again.
    key = F.when(sound, F.struct(F.xxhash64(F.lit(1), v).alias("a"), F.xxhash64(F.lit(2), v).alias("b")))
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("v"), key["a"].alias("a"), key["b"].alias("b"))
    groups = rows.where("a IS NOT NULL").groupBy("a", "b").agg(F.first("v").alias("v"), F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = stored(groups.withColumn("size", F.size("v")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = stored(link_vectors(nodes.select("node", "v", "size", "copies"), min_cosine), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    parts = connected_components(links, "node", "root").select(F.col("id").alias("node"), F.col("component_id").alias("part"))
    placed = nodes.select("node", "a", "b", "first_id", "copies").join(counts, "node", "left").join(parts, "node", "left")
    placed = stored(placed.withColumn("part", F.coalesce("part", "node")), "vector-parts")
    found = placed.join(placed.groupBy("part").agg(F.min("first_id").alias("component_id")), "part").select(
        "a", "b", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "id")
    return rows.drop("v").join(found, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )

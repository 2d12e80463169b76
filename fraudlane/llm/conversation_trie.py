"""Trie of the turn prefixes that conversations share.

Conversations are ordered by the digests of their turns and cut into shards at splitter keys, so all that
start with the same turns lie side by side. A node whose prefix is no prefix of a splitter has all its
conversations in one shard, which finishes it alone. The others form a small skeleton, the trie of the
splitters: it is broadcast, every shard adds up its part of each skeleton node, and the parts are reduced.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import sample_at_most, share
from fraudlane.sources.sinks import stored

#: A shard holds about this many turns at least, while there are fewer shards than shuffle partitions, and at most.
SMALL_SHARD, LARGE_SHARD = 10_000, 500_000
#: Conversations looked at to choose each splitter.
SAMPLE_PER_SHARD = 32
_DIGEST = 16
_BEFORE_ALL = -(1 << 63)
_NODES = (
    "skeleton int, parent_skeleton int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends_sha256 string"
)
_ROLLED = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (16 bytes for each turn, in order) and each turn's ``words``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    steps = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    sorted_steps = steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return sorted_steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.words").alias("words"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // _DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * _DIGEST] == b[: middle * _DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def choose_splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Keys that cut conversations, ordered by path and id, into shards of about equal numbers of turns.

    A key keeps only the turns that tell it from the conversation before it. Between equal
    conversations the id decides, so that a large group of copies is spread over shards.
    """
    sample = sorted(sample)
    ends = np.cumsum([1 + len(path) // _DIGEST for path, _ in sample])
    keys = []
    for at in np.unique(np.searchsorted(ends, ends[-1:] * np.arange(1, shards) / shards, side="right")) if sample else ():
        if at:
            before, (path, conv) = sample[at - 1][0], sample[at]
            keys.append((path, conv) if path == before else (path[: (shared_turns(before, path) + 1) * _DIGEST], _BEFORE_ALL))
    return keys


def splitter_trie(keys: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """Number of each splitter prefix by its parent's number and last turn; the root is 0 and parents come first."""
    nodes: dict[tuple[int, bytes], int] = {}
    for path, _ in keys:
        at = 0
        for i in range(0, len(path), _DIGEST):
            at = nodes.setdefault((at, path[i : i + _DIGEST]), len(nodes) + 1)
    return nodes


def roll_up(parents: list[int], words: list[int], rows: dict[str, list[int]], held_back: list[int | None]) -> None:
    """Add every node, children first, to its parent, but for those that are ``held_back`` for the reduction."""
    convs, members, children, leaves, saved = (rows[name] for name in _ROLLED)
    for i in range(len(parents) - 1, -1, -1):
        if held_back[i] is not None:
            continue
        leaves[i] = leaves[i] if children[i] else 1
        saved[i] += (members[i] - 1) * words[i]
        up = parents[i]
        if up >= 0:
            convs[up] = min(convs[up], convs[i])
            members[up] += members[i]
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]


def _ids_digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _shard_nodes(trie):
    """Nodes of one shard; parts of skeleton nodes carry their number, followed by the conversations that end there."""
    none = (1 << 63) - 1

    def finish(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        ids, paths, turn_words = (shard.column(c).to_pylist() for c in ("conv_id", "path", "words"))
        parents, depths, words, skeleton, digests = [-1], [0], [0], [0], [None]
        rows = {name: [none if name == "conv_id" else 0] for name in _ROLLED}
        ending = []
        line, before, at = [0], b"", 0
        while at < len(ids):
            path, end = paths[at], at + 1
            while end < len(ids) and paths[end] == path:
                end += 1
            del line[shared_turns(before, path) + 1 :]
            for depth in range(len(line), len(path) // _DIGEST + 1):
                up = line[-1]
                line.append(len(parents))
                parents.append(up)
                depths.append(depth)
                words.append(turn_words[at][depth - 1])
                skeleton.append(None if skeleton[up] is None else trie.value.get((skeleton[up], path[(depth - 1) * _DIGEST : depth * _DIGEST])))
                digests.append(None)
                for name in _ROLLED:
                    rows[name].append(none if name == "conv_id" else 0)
            node = line[-1]
            rows["conv_id"][node], rows["n_convs"][node] = ids[at], end - at
            if skeleton[node] is None:
                digests[node] = _ids_digest(ids[at:end])
            else:
                ending += [(skeleton[node], conv) for conv in ids[at:end]]
            before, at = path, end
        roll_up(parents, words, rows, skeleton)
        nobody = _ids_digest(())
        up_skeleton = [None if s is not None else skeleton[up] for s, up in zip(skeleton, parents, strict=True)]
        nodes = {
            "skeleton": skeleton,
            "parent_skeleton": up_skeleton,
            "depth": depths,
            "parent_conv_id": [None if s is not None or u is not None else rows["conv_id"][up] for s, u, up in zip(skeleton, up_skeleton, parents, strict=True)],
            "words": words,
            "ends_sha256": [d or nobody for d in digests],
            **rows,
        }
        members = {"skeleton": [s for s, _ in ending], "conv_id": [conv for _, conv in ending]}
        schema = pa.schema([(c, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[t]) for c, t in (f.split() for f in _NODES.split(", "))])
        tables = [pa.table({c: pa.array(part.get(c, [None] * len(part["skeleton"])), schema.field(c).type) for c in schema.names}) for part in (nodes, members)]
        return pa.concat_tables(tables)

    return finish


def _hash_runs(batches):
    """Digest of the ids of each skeleton node, from rows in the order of node and id; nothing but the running digest is held."""
    schema = pa.schema([("skeleton", pa.int32()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        nodes, ids = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero(np.diff(nodes)) + 1
        for part in np.split(np.arange(len(nodes)), cuts) if len(nodes) else ():
            text = ",".join(map(str, ids[part].tolist()))
            if nodes[part[0]] == node:
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                yield pa.RecordBatch.from_pylist([{"skeleton": node, "ends_sha256": digest.hexdigest()}], schema)
            node, digest = int(nodes[part[0]]), hashlib.sha256(text.encode())
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"skeleton": node, "ends_sha256": digest.hexdigest()}], schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the root (no turn) included.

    ``turns`` has ``conv_id``, ``turn`` (its place: nulls first, equal ones in a fixed order), ``role`` and
    ``text``; a null role or text counts as empty, and a repeated row as one more turn. ``conversations``
    may name (``conv_id``) those without a turn. Rows without a ``conv_id`` belong to no conversation.

    A node is named by its smallest conversation and its depth. ``n_convs`` conversations start with it, ``n_children``
    nodes follow it, ``n_leaves`` nodes of its subtree have no child. ``saved_tokens`` is what its subtree saves when every
    node's last text is processed once instead of once a conversation, in words. ``ends_sha256`` marks the
    conversations that end there: the SHA-256 of their ids, ascending, joined by commas.

    One conversation's turns, without their texts, have to fit in a task. No conversation at all gives no row.
    """
    spark = turns.sparkSession
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    if shards is None:
        n_turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
        shards = max(1, min(n_turns // SMALL_SHARD, int(spark.conf.get("spark.sql.shuffle.partitions"))), n_turns // LARGE_SHARD)
    sample = sample_at_most(paths, "conv_id", shards * SAMPLE_PER_SHARD).select("path", "conv_id").collect() if shards > 1 else []
    keys = choose_splitters([(bytes(r["path"]), r["conv_id"]) for r in sample], shards)
    trie = splitter_trie(keys)
    shared_keys = share(spark, keys)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared_keys.value, key) for key in zip(path, conv, strict=True)], dtype="int32")

    sharded = paths.withColumn("shard", shard_of("path", "conv_id"))
    nodes = stored(sharded.groupBy("shard").applyInArrow(_shard_nodes(share(spark, trie)), _NODES), "trie-nodes")

    parts = nodes.where("skeleton IS NOT NULL AND depth IS NOT NULL").groupBy("skeleton")
    top = parts.agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _ROLLED[1:]), F.max("depth").alias("depth"), F.max("words").alias("words"))
    top = top.orderBy("skeleton").toPandas()
    if top.empty:
        return nodes.select("conv_id", "depth", "parent_conv_id", *_ROLLED[1:], "ends_sha256")
    rows = {name: top[name].tolist() for name in _ROLLED}
    parents = [-1, *(up for up, _ in trie)]
    roll_up(parents, top["words"].tolist(), rows, [None] * len(parents))
    skeleton = spark.createDataFrame(
        [(i, rows["conv_id"][i], int(top["depth"][i]), None if up < 0 else rows["conv_id"][up], *(rows[c][i] for c in _ROLLED[1:])) for i, up in enumerate(parents)],
        "skeleton int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint",
    )
    members = nodes.where("skeleton IS NOT NULL AND depth IS NULL").select("skeleton", "conv_id")
    digests = members.repartition("skeleton").sortWithinPartitions("skeleton", "conv_id").mapInArrow(_hash_runs, "skeleton int, ends_sha256 string")
    skeleton_rows = skeleton.join(digests, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_ids_digest(()))))
    above = F.broadcast(skeleton.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above")))
    finished = nodes.where("skeleton IS NULL").join(above, "parent_skeleton", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", *_ROLLED[1:], "ends_sha256"]
    return finished.select(*columns).unionByName(skeleton_rows.select(*columns))

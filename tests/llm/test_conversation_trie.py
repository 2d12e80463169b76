"""Prefix trie of conversations against a plain walk over all prefixes."""

import hashlib
import random
import re

import pytest

from fraudlane.llm.conversation_trie import choose_splitters, conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path int, words string"


def brute_force(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    found = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shards", [None, 1, 5, 40])
def test_trie_equals_walk(spark, shards):
    rng = random.Random(5)
    said = {c: [(rng.choice("ua"), " ".join(["x"] * rng.randrange(3))) for _ in range(rng.randrange(6))] for c in range(60)}
    said |= {c: [("u", "same start"), ("a", "same end\tof it")] for c in range(100, 160)}  # copies, spread over shards
    said |= {200: [("u", "long")] * 300, 201: [("u", "long")] * 299 + [("a", "long")], -3: []}
    rows = [(c, i or None, role or None, text or None, 1, "w") for c, turns in said.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 0, "u", "nobody's", 1, "w")]
    ids = spark.createDataFrame([(c,) for c in said], "conv_id bigint")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, shards=shards).collect()
    assert {tuple(r) for r in got} == brute_force(said) and len(got) == len(set(got))


def test_repeated_rows_and_empty_tables(spark):
    said = [(1, 0, "u", "a b", 1, "w")] * 2 + [(2, 0, "u", "a b", 1, "w")]
    got = {(r["conv_id"], r["depth"]): (r["n_convs"], r["saved_tokens"]) for r in conversation_trie(spark.createDataFrame(said, SCHEMA)).collect()}
    assert got == {(1, 0): (2, 2), (1, 1): (2, 2), (1, 2): (1, 0)}
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_splitters_keep_only_what_tells_them_apart():
    a, b, c = b"a" * 16, b"b" * 16, b"c" * 16
    assert choose_splitters([(a + b + c, 1), (a + c + c, 2)], 2) == [(a + c, -(1 << 63))]
    assert choose_splitters([(a + b, 1), (a + b, 2)], 2) == [(a + b, 2)]
    assert choose_splitters([], 3) == []

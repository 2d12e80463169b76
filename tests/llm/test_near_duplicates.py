"""SimHash groups, vector links and connected components against brute force."""

import os
import re

import numpy as np
import xxhash

from fraudlane.llm import embeddings
from fraudlane.llm.embeddings import fit_index, near_duplicate_vectors
from fraudlane.operators.components import connected_components
from fraudlane.llm.simhash import build_tree, fingerprint, link_fingerprints, route, simhash_components


def components(n, linked):
    """Smallest position reachable from each of ``n`` positions."""
    roots = np.arange(n)
    while True:
        new = np.where(linked, roots[None, :], n).min(1, initial=n)
        new = np.minimum(roots, new)
        if (new == roots).all():
            return roots
        roots = new


def test_fingerprint_by_definition():
    for text in ["", "One", "A b", "The cat THE cat the Cat sat\u00a0on\u2003it É é", "x " * 70_000]:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        k = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(len(words) - k + 1)] if words else []
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) == want
    assert fingerprint(None) == 0


def test_tree_misses_no_close_pair():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    near = points[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    both = np.concatenate([points, near])
    leaf, place = route(build_tree(both, len(both), 2, 60), both, 2)
    held = [set(leaf[place == i]) for i in range(len(both))]
    assert len(set(leaf)) > 5 and all(held[i] & held[600 + i] for i in range(300))


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    marks = rng.integers(0, 1 << 62, 150, dtype=np.int64)
    chain = marks[0] ^ (np.int64(3) << np.arange(0, 60, 2, dtype=np.int64)).cumsum()  # neighbours two bits apart
    values = np.concatenate([marks, chain, marks[:50] ^ np.int64(5), marks[:20], [0, 0, -1]])
    ids = rng.permutation(len(values)) - 40
    order = np.argsort(ids)
    bits = values[order].view(np.uint64)
    apart = np.bitwise_count(bits[:, None] ^ bits[None, :])
    want = ids[order][components(len(ids), apart <= 2)]
    frame = spark.createDataFrame([(int(i), int(v)) for i, v in zip(ids, values)], "doc_id bigint, fp bigint")
    got = sorted((r["doc_id"], r["component_id"]) for r in link_fingerprints(frame, "doc_id", leaf_rows=40).collect())
    assert got == list(zip(ids[order].tolist(), want.tolist()))


def test_odd_documents(spark):
    rows = [(4, None, 1), (9, "", 1), (3, " \n", 1), (7, "Same text here twice", 1), (6, "same  TEXT here\ntwice", 1), (6, "same  TEXT here\ntwice", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash_components(docs).collect())
    assert got == [(3, 3), (4, 3), (6, 6), (6, 6), (7, 6), (9, 3)]
    assert simhash_components(docs.limit(0)).count() == 0


def test_documents_without_or_with_repeated_ids(spark):
    rows = [(None, "one text here"), (5, "one text here"), (5, "quite another text there"), (2, "quite another text there"), (None, "alone with these words")]
    got = [(r["doc_id"], r["component_id"]) for r in simhash_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()]
    assert sorted(got, key=str) == [(2, 2), (5, 2), (5, 5), (None, 5), (None, None)]


def test_dense_fingerprints_are_compared_in_blocks(spark):
    close = [(1 << i) | (1 << j) for i in range(24) for j in range(i)]  # all of two bits, so up to four apart, in one chain
    frame = spark.createDataFrame([(i, fp) for i, fp in enumerate([*close, -1])], "doc_id bigint, fp bigint")
    got = {r["doc_id"]: r["component_id"] for r in link_fingerprints(frame, "doc_id", leaf_rows=10).collect()}
    assert got == {i: 0 for i in range(len(close))} | {len(close): len(close)}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1200)] + [(7, 7), (1000, 5)]
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {5: 5} | {i: 5 for i in range(1000, 1200)}


def vectors():
    rng = np.random.default_rng(8)
    base = rng.standard_normal((400, 32))
    near = base[:100] + 0.2 * rng.standard_normal((100, 32)) * np.linalg.norm(base[:100], axis=1)[:, None] / np.sqrt(32)
    group = base[0] + 0.02 * rng.standard_normal((60, 32))
    return np.concatenate([base, near, group, base[:30], 3 * base[30:40]]).astype(np.float32)


def test_vector_links_against_brute_force(spark):
    x = vectors()
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(10_000 + i, v, 0) for i, v in enumerate(odd)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, node int")).toPandas().set_index("vec_id").sort_index()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    own = got.iloc[: len(x)]
    assert (own["n_links"].to_numpy() <= linked.sum(1)).all() and own["n_links"].sum() >= 0.98 * linked.sum()
    assert (own["component_id"].to_numpy() == components(len(x), linked)).mean() > 0.98
    rest = got.iloc[len(x) :]
    assert (rest["n_links"] == 0).all() and rest["kept"].all() and (rest["component_id"] == rest.index).all()


def test_vectors_that_share_a_direction():
    rng = np.random.default_rng(9)
    x = rng.standard_normal((3000, 64)) * np.sqrt(0.25 / 64)
    x[:, 0] += np.sqrt(0.75)
    x /= np.linalg.norm(x, axis=1)[:, None]
    away = rng.standard_normal((3000, 64))
    away -= (away * x).sum(1)[:, None] * x
    near = 0.951 * x + np.sqrt(1 - 0.951**2) * away / np.linalg.norm(away, axis=1)[:, None]
    index = fit_index(x, 10_000_000, 0.95)
    one, other = index.codes(x), index.codes(near)
    apart = np.bitwise_count(one ^ other).sum(1, dtype=int)
    assert ((index.pieces(one) == index.pieces(other)).any(1) & (apart <= index.max_bits)).mean() >= 0.97


def test_vectors_of_several_lengths_and_without_ids(spark):
    rng = np.random.default_rng(10)
    long, short = rng.standard_normal((2100, 24)), rng.standard_normal((40, 8))
    values = [*long.tolist(), *(2 * long[:30] + 1e-3).tolist(), *short.tolist(), *short[:20].tolist(), [3.0], [5.0], [-1.0]]
    rows = [(i, v) for i, v in enumerate(values)] + [(None, long[0].tolist()), (None, [1.0, 2.0]), (None, None), (7, long[8].tolist())]
    got = {}
    for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect():
        got.setdefault(r["vec_id"], []).append(tuple(r)[1:])
    assert sorted(got.pop(None), key=str) == [(0, None, True), (0, None, True), (2, 0, False)]
    assert sorted(got.pop(7)) == [(1, 7, True), (2, 7, True)] and got.pop(8) == [(2, 7, False)] and got.pop(2108) == [(2, 7, False)]
    assert got.pop(2107) == [(1, 7, False)]
    assert got.pop(0) == [(2, 0, True)] and got.pop(2100) == [(2, 0, False)]
    for first, second, n in ((1, 2101, 29), (2130, 2170, 20)):
        for i in range(n):
            if first + i not in (7, 8):
                assert got.pop(first + i) == [(1, first + i, True)] and got.pop(second + i) == [(1, first + i, False)]
    assert got.pop(2190) == [(1, 2190, True)] and got.pop(2191) == [(1, 2190, False)]
    assert all(rest == [(0, i, True)] for i, rest in got.items())


def test_dense_vectors_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "DIRECT_ROWS", 2)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.standard_normal((1, 16)) + 0.01 * rng.standard_normal((150, 16)), rng.standard_normal((100, 16))])
    got = near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    assert (got["n_links"].to_numpy() == (unit @ unit.T >= 0.95).sum(1) - 1).all() and (got["component_id"][:150] == 0).all()


def test_recall_of_pairs_planted_among_real_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")).select("vec_id", "embedding").toPandas()
    x = np.stack(table["embedding"].to_numpy()).astype(float)
    x = np.concatenate([x, x + 0.01 * np.random.default_rng(1).standard_normal(x.shape)])  # more rows than are compared without an index
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    rng = np.random.default_rng(12)
    away = rng.standard_normal((1000, x.shape[1]))
    away -= (away * unit[:1000]).sum(1)[:, None] * unit[:1000]
    near = 0.952 * unit[:1000] + np.sqrt(1 - 0.952**2) * away / np.linalg.norm(away, axis=1)[:, None]
    unit = np.concatenate([unit, near])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id bigint, embedding array<double>")
    got = near_duplicate_vectors(rows).toPandas().set_index("vec_id").sort_index()["n_links"].to_numpy()
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    assert (got <= want).all() and got.sum() >= 0.98 * want.sum()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_duplicate_vectors(empty).count() == 0

"""Benchmark leaks, sequence packing and the whole pipeline."""

import os
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlane.llm.decontaminate import find_leaks
from fraudlane.llm.jobs import drop_benchmark_leaks, keep_one_of_each_group, tokenizer_definition
from fraudlane.llm.packing import best_fit_decreasing, lower_bound, pack_documents, pack_pieces

WORDS = [f"w{i}" for i in range(3000)]


def test_leaks_by_containment(spark):
    item = " ".join(WORDS[:24])  # 20 shingles, 16 of which make 0.8
    docs = [
        (1, " ".join(WORDS[1000:2000]) + "\n" + item.upper().replace(" ", ", ") + "! " + " ".join(WORDS[2000:])),
        (2, " ".join(WORDS[4:24])),
        (3, " ".join(WORDS[5:24])),
        (4, item), (4, item), (5, None), (6, ""), (7, "w0 w1 w2 w3"), (8, item + " " + item),
    ]
    items = [(1, item), (2, item), (3, None), (4, "w0 w1 w2 w3"), (5, " ".join(WORDS[2990:2995]))]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, h int, words int")
    got = {(r["doc_id"], r["item_id"]): (r["shared_shingles"], r["containment"]) for r in find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    whole = {(d, i): (20, 1.0) for d in (1, 4, 8) for i in (1, 2)}
    assert got == whole | {(2, 1): (16, 0.8), (2, 2): (16, 0.8), (1, 5): (1, 1.0)}
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(frame, empty).count() == 0 and find_leaks(frame.limit(0), spark.createDataFrame(items, empty.schema)).count() == 0


def test_leaks_equal_brute_force(spark, sf001):
    """Every document against every item, by the share of the item's five-word runs that the document holds."""

    def shingles(text):
        words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    asked = {r["item_id"]: shingles(r["text"]) for r in items.collect()}
    want = {}
    for r in docs.collect():
        held = shingles(r["text"])
        for item, needed in asked.items():
            if needed and len(needed & held) >= 0.8 * len(needed) - 1e-9:
                want[r["doc_id"], item] = len(needed & held)
    got = find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]): r["shared_shingles"] for r in got} == want and len(got) == len(want) > 0


def test_leaks_of_rows_without_or_with_repeated_ids(spark):
    one, two = " ".join(WORDS[:20]), " ".join(WORDS[100:160])
    docs = [(None, one), (7, two), (7, "clean text of a few words"), (8, " ".join(WORDS[:10])), (8, " ".join(WORDS[10:20])), (None, "also clean, with enough words")]
    items = [(1, one), (1, two), (None, one)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = find_leaks(frame, spark.createDataFrame(items, "item_id bigint, text string")).select("doc_id", "item_id", "containment").collect()
    assert sorted(map(tuple, got), key=str) == [(7, 1, 1.0), (None, 1, 1.0), (None, None, 1.0)]


def test_stages_keep_rows_by_themselves(spark, tmp_path):
    item = " ".join(WORDS[:20])
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = [" ".join(WORDS[i : i + 60]) for i in range(100, 1000, 100)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (4, texts[3]), (None, item), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (4, texts[3]), (None, item), (5, None)], key=str)
    clean = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in rows if r[1] != item), key=str)


def test_packing_bounds():
    rng = np.random.default_rng(2)
    for high in (30, 60, 100):
        lengths = rng.integers(1, high + 1, 500)
        bins, offsets = best_fit_decreasing(lengths, 100)
        filled = np.bincount(bins, lengths)
        assert filled.max() <= 100 and lower_bound(lengths, 100) <= len(filled)
        for b in range(len(filled)):
            own = np.argsort(offsets[bins == b])
            assert (offsets[bins == b][own] == np.cumsum(np.append(0, lengths[bins == b][own][:-1]))).all()
    assert lower_bound(np.array([51, 52, 53]), 100) == 3 and lower_bound(np.array([34] * 6), 100) == 3


def check_sequences(rows, capacity=4096):
    """Number of sequences, once their pieces are gapless and fit."""
    held: dict[int, list] = {}
    for r in rows:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in held.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_groups_exchange_documents(spark):
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 1500, 3000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id bigint, length bigint")
    rows = pack_pieces(pieces, group_rows=100).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    assert check_sequences(rows) <= lower_bound(lengths) + 3


def test_packed_tokens(spark):
    texts = [None, "", "Don't STOP: it's <|endoftext|> naïve ΣΑΣ, “quoted” 3.14!", "a<|endoftext|>B <|EndOfText|> <|startoftext|>", "élan Élan, e\u0301lan?", "the cat sat " * 9000, "a" * 5000, "tied", "tied"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pack_documents(docs, tokenizer_definition()).collect()
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    want = set()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))}
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    check_sequences(rows)
    assert pack_documents(docs.limit(0), tokenizer_definition()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_pipeline_keeps_clean_documents(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumnsRenamed({"n_chars": "score"})
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.dtypes == docs.dtypes
    assert kept.exceptAll(docs).count() == 0 and kept.count() > 0.7 * docs.count()
    check_sequences(corpus_pipeline.STAGES[-1][1](spark, kept, root).collect())

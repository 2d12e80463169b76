"""Counted terms against a plain count, and the audit against its SQL."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudlane.llm import source_divergence as audit
from tests import compare

SCHEMA = "lang string, source string, text string, term string, count int"


def test_pointer_sort_counts_terms(spark, monkeypatch):
    long = "x" * 70
    texts = ["The the THE end", "ends", "", None, "Éa éa\x00b", "abcdefgh abcdefghi abcdefgh", f"{long}a {long}b {long}a", "a" * 9000, "naïve 日本語 Σ1ς", "the", "1 2"] * 3
    rows = [(None if i % 5 == 0 else "ab"[i % 2], "" if i % 7 == 0 else f"s{i % 3}", t, "t", 1) for i, t in enumerate(texts)]
    want: dict[tuple, list] = defaultdict(lambda: [0, 0])
    for lang, source, text, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for term, n in Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)).items():
            want[lang or "", source, term][0] += n
            want[lang or "", source, term][1] += 1
    for size in (audit.SORTED_BYTES, 20):
        monkeypatch.setattr(audit, "SORTED_BYTES", size)
        got = {tuple(r)[:3]: [r["count"], r["docs"]] for r in audit.count_by_source(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == want


def test_shares_do_not_overflow():
    parts, whole = np.array([3, 10**14, 7 * 10**14]), 10**15 - 3
    assert audit.billionths(parts, np.array(whole)).tolist() == [1 + 10**9 * int(p) // whole for p in parts]


def test_audit_equals_sql(spark, sf01, monkeypatch):
    monkeypatch.setattr(audit, "BLOCK_CELLS", 1000)
    monkeypatch.setattr(compare, "TABLES", ["documents"])
    found = audit.source_divergence(spark.read.parquet(f"{sf01}/documents.parquet"))
    assert compare.assert_same_rows(found, audit.SOURCE_DIVERGENCE_SQL, sf01) > 2000


@pytest.mark.parametrize("rows", [[], [("en", "a", None, None, 1), ("en", "b", "few words", None, 1), (None, None, "", None, 1)]])
def test_without_common_terms(spark, rows):
    got = {tuple(r) for r in audit.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == ({("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)} if rows else set())

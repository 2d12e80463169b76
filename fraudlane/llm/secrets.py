"""Secrets in texts, found through a trigram index.

Every rule is a regular expression. Whatever it matches must hold certain trigrams (three characters in a
row), so the rule becomes a Boolean query: one of several sets of trigrams, each needed whole. An inverted
index holds the postings of the trigrams that rules ask for; intersecting them leaves few candidates, on which
the expression itself decides. A rule that needs no trigram, such as a long run of hex digits, scans all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlane.sources.sinks import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_chars`` don't count, but are passed over."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: Credentials assigned to a name, cloud access keys and hex keys; then private keys and tokens with well-known prefixes.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
)
#: A candidate table of up to this many rows (an id and a number) is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: A rule with more alternatives than this keeps only the trigrams that all of them need.
_ALTERNATIVES = 64


def _follow(parsed, states: set[tuple[frozenset, str]]) -> set[tuple[frozenset, str]]:
    """States (trigrams needed so far, last literal characters) after a part of an expression."""

    def then(char: str) -> set:
        return {(needed | {tail + char} if len(tail) == 2 else needed, (tail + char)[-2:]) for needed, tail in states}

    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            states = then(chr(value).lower())
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            states = set().union(*(then(chr(char).lower()) for _, char in value))
        elif name == "SUBPATTERN":
            states = _follow(value[3], states)
        elif name == "BRANCH":
            states = set().union(*(_follow(branch, states) for branch in value[1]))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            states = states | _follow(value[2], states)
        elif name == "MAX_REPEAT" and value[0] > 0:
            states = {(needed, "") for needed, _ in _follow(value[2], states)}
        elif name != "AT":
            states = {(needed, "") for needed, _ in states}
        if len(states) > _ALTERNATIVES:
            states = {(frozenset.intersection(*(needed for needed, _ in states)), "")}
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds whole; none if a match needs no trigram."""
    options = {needed for needed, _ in _follow(regex_parser.parse(pattern), {(frozenset(), "")})}
    return sorted((o for o in options if not any(other < o for other in options)), key=sorted) if all(options) else []


def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings ``trigram, doc_id`` of the given lower-case trigrams over whole texts, letters in either case."""
    lowered = docs.select(F.col(id_col).alias("doc_id"), F.lower(F.col(text_col)).alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[int, list[frozenset[str]]]) -> DataFrame:
    """``doc_id, rules``: documents whose postings fulfil a query, with a bit set for each such rule.

    Where an id is repeated, its rows' postings count together, which can only add candidates.
    """
    options = [(rule, number, len(needed), t) for rule, sets in queries.items() for number, needed in enumerate(sets) for t in sorted(needed)]
    names = ("rule", "number", "needed", "trigram")
    asked = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(names, option, strict=True))) for option in options))
    wanted = index.sparkSession.range(1).select(F.inline(asked))
    met = index.join(F.broadcast(wanted), "trigram").groupBy("doc_id", "rule", "number", "needed").agg(F.count("*").alias("held")).where("held >= needed")
    return met.groupBy("doc_id").agg(F.expr("bit_or(shiftleft(1L, rule))").alias("rules"))


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of a rule's matches, leftmost first and never overlapping: ``start, rank, end, kind`` in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(part["secret"]) >= rule.min_chars, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of ``start, end, kind``.

    Spans count code points, ``end`` exclusive, and come by start, then in the order of ``rules``. Null and empty texts
    hold none. Repeated rows are judged one by one. Rows without an id aren't in the index, so every rule scans them.
    """
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    indexed = {i: sets for i, sets in queries.items() if sets}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.withColumn("rules", F.lit(0).cast("bigint"))
    if indexed:
        trigrams = sorted(set().union(*(needed for sets in indexed.values() for needed in sets)))
        found = stored(candidates(trigram_index(texts.where("doc_id IS NOT NULL"), trigrams), indexed), "secret-candidates")
        rows = texts.join(F.broadcast(found) if found.count() <= BROADCAST_ROWS else found, "doc_id", "left")
    marked = F.when(F.col("doc_id").isNull(), F.lit(-1).cast("bigint")).otherwise(F.coalesce("rules", F.lit(0).cast("bigint")))
    spans = [
        F.when(marked.bitwiseAND(F.lit(1 << i)) != 0, matches(F.col("text"), rule, i)) if i in indexed else matches(F.col("text"), rule, i)
        for i, rule in enumerate(rules)
    ]
    ordered = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return rows.select("doc_id", F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("secrets"))

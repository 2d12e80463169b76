"""How each source's choice of words differs from its language and from the language's other sources.

Terms are counted by sorting pointers. Every term start in a task's Arrow text buffer gets a pointer,
and multikey quicksort orders the pointers by the bytes that follow, eight at a time: pointers that
tie on one slice of bytes go on to the next. Equal terms then form runs, and a run's steps from one
document or source to the next give the document frequency and the counts by source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlane.llm.common import share
from fraudlane.sources.sinks import stored

#: A term has to be in so many documents of a language, and so many terms are listed for each source.
MIN_DOCUMENTS, TOP_TERMS = 10, 10
#: Bytes of text sorted at once, but for a longer document.
SORTED_BYTES = 8 << 20
#: Counts of terms that one task compares between sources, and cells of the table it lays them out in.
BLOCK_ROWS, BLOCK_CELLS = 200_000, 1_000_000
#: Terms that tie on so many bytes are compared whole.
_LONG = 64
_TERM_BYTES = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_MASKS = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS total FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), languages AS (
    SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT g.lang, g.source, k.term, k.total, count(f.term) AS count
    FROM groups g JOIN kept k USING (lang) LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term
    GROUP BY ALL
), shares AS (
    SELECT c.lang, source, term, count,
           1 + 1000000000::HUGEINT * (count + 2) // (sum(count) OVER (PARTITION BY c.lang, source) + 2 * v) AS p,
           1 + 1000000000::HUGEINT * (total + 2) // (n + 2 * v) AS q
    FROM counted c JOIN languages USING (lang)
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
WHERE part = 'pair' OR rank <= 10
"""


def term_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of letters and non-ASCII bytes; none crosses from one document to the next."""
    inside = _TERM_BYTES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside)[:-1]))
    return starts, np.flatnonzero(inside & (edge[1:] | ~np.append(inside, False)[1:])) + 1 - starts


def multikey_sort(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers in the order of their terms, and whether a new term begins at each place."""
    slices = np.ndarray(len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))

    def slice_at(pointers: np.ndarray, depth: int) -> np.ndarray:
        return slices[np.minimum(starts[pointers] + depth, len(data))] & _MASKS[np.clip(lengths[pointers] - depth, 0, 8)]

    keys = slice_at(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    new_term = np.ones(len(order), bool)
    new_term[1:] = np.diff(keys[order]) != 0
    tied, depth = np.arange(len(order)), 8
    while len(tied):
        run = np.cumsum(new_term[tied])
        goes_on = (np.bincount(run) > 1) & (np.bincount(run, lengths[order[tied]] > depth) > 0)
        tied, run = tied[goes_on[run]], run[goes_on[run]]
        pointers = order[tied]
        if depth < _LONG:
            keys = slice_at(pointers, depth)
        else:
            whole = np.empty(len(pointers), object)
            whole[:] = [data[starts[p] : starts[p] + lengths[p]].tobytes() for p in pointers]
            keys = np.unique(whole, return_inverse=True)[1] if len(whole) else np.empty(0, np.int64)
        by_key = np.lexsort((keys, run))
        order[tied], keys = pointers[by_key], keys[by_key]
        new_term[tied[1:]] |= keys[1:] != keys[:-1]
        if depth >= _LONG:
            break
        depth += 8
    return order, new_term


def count_terms(texts: pa.LargeStringArray, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each group of documents, with its group, its occurrences there and the documents that hold it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    starts, lengths = term_pointers(data, offsets)
    if not len(starts):
        return pa.array([], pa.string()), *(np.empty(0, np.int64) for _ in range(3))
    order, new_term = multikey_sort(data, starts, lengths)
    # Documents are numbered group by group, so that in a run of equal terms those of a group are neighbours.
    by_group = np.argsort(groups, kind="stable")
    place = np.argsort(by_group)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    run, at = np.divmod(np.sort((np.cumsum(new_term) - 1) * len(groups) + place[doc[order]]), len(groups))
    group = groups[by_group][at]
    new_doc = np.append(True, (np.diff(run) != 0) | (np.diff(at) != 0))
    first = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(group) != 0)))
    term = order[np.flatnonzero(new_term)][run[first]]
    ends = np.append(0, np.cumsum(lengths[term]))
    letters = data[np.repeat(starts[term] - ends[:-1], lengths[term]) + np.arange(ends[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(term), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    return terms.cast(pa.string()), group[first], np.diff(np.append(first, len(run))), np.add.reduceat(new_doc.astype(np.int64), first)


def _count_batches(batches):
    """Counted terms of Arrow batches (lang, source, text), a few megabytes of text at a time."""
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        codes = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
        texts = batch.column(2).cast(pa.large_string())
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else np.empty(0, np.int64)
        part = (np.cumsum(sizes) - sizes) // SORTED_BYTES
        for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1) if len(texts) else ():
            terms, group, count, docs = count_terms(texts.slice(rows[0], len(rows)), codes[rows])
            lang, source = np.divmod(group, len(sources.dictionary))
            columns = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms, pa.array(count), pa.array(docs)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "docs"])


def billionths(parts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 * parts / wholes), by long division, so that no product overflows."""
    found, rest = np.zeros(np.broadcast(parts, wholes).shape, np.int64), parts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, wholes)
        found = found * 1000 + digits
    return found + 1


def _compare_sources(sizes):
    """Sums over a block of terms of the difference between every two sources of a language."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        names, totals, vocabulary = sizes.value[key[0].as_py()]
        wholes = totals + 2 * vocabulary
        place = {name: i for i, name in enumerate(names)}
        encoded = rows.column("source").combine_chunks().dictionary_encode()
        source = np.array([place[s] for s in encoded.dictionary.to_pylist()])[encoded.indices.to_numpy()]
        term = rows.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(term, kind="stable")
        term, source, count = term[order], source[order], rows.column("count").to_numpy()[order]
        sums = np.zeros((len(names), len(names)), np.int64)
        step = max(1, BLOCK_CELLS // len(names))
        for low in range(0, term[-1] + 1, step):
            own = slice(*np.searchsorted(term, (low, low + step)))
            table = np.zeros((min(step, term[-1] + 1 - low), len(names)), np.int64)
            table[term[own] - low, source[own]] = count[own]
            p = billionths(table + 2, wholes)
            for a in range(len(names) - 1):
                one, others = p[:, a : a + 1], p[:, a + 1 :]
                sums[a, a + 1 :] += ((one - others) ** 2 // (one + others)).sum(axis=0)
        a, b = np.triu_indices(len(names), 1)
        names = pa.array(names, pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": sums[a, b]})

    return compare


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * v)")


def count_by_source(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, count, docs``: occurrences of every term and documents that hold it, over whole texts."""
    columns = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text")))
    counted = docs.select(*columns).mapInArrow(_count_batches, "lang string, source string, term string, count bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how much each source differs, and by which terms.

    A term is a run of letters (all non-ASCII characters count as such), with A-Z lower-cased. Terms of at least
    ``min_documents`` documents of a language are compared by their smoothed share p in a source, in
    billionths. Two shares differ by (p - q)² / (p + q), rounded down. ``part`` is ``pair`` for the sum
    over all terms against each other source of the language, and ``term`` for the ``top_terms`` terms
    that a source uses more than its language does.

    Null texts, languages and sources count as empty. A source without any term is still compared; where a
    language has no common term, all its pairs have value 0. A repeated row is one more document.
    """
    spark = docs.sparkSession
    counts = stored(count_by_source(docs, text_col, lang_col, source_col), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total")).where(F.col("docs") >= min_documents).drop("docs")
    kept = stored(counts.drop("docs").join(common, ["lang", "term"]), "common-terms")

    groups = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source")))).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    languages = kept.select("lang", "term", "total").distinct().groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("lang_n"))
    sized = stored(groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0, ["n", "v", "lang_n"]), "source-sizes")

    # The sources are few enough to be shared: the result has a row for every two of them.
    by_lang: dict[str, tuple] = {}
    for lang, rows in sized.toPandas().groupby("lang"):
        by_lang[lang] = (rows["source"].tolist(), rows["n"].to_numpy(np.int64), int(rows["v"].iloc[0]))
    blocks = kept.count() // BLOCK_ROWS + 1
    blocked = kept.select("lang", "source", "term", "count", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    sums = blocked.groupBy("lang", "block").applyInArrow(_compare_sources(share(spark, by_lang)), "lang string, a string, b string, value bigint")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both_ways = sums.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value")
    others = sized.select("lang", "source").join(sized.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(both_ways.select("lang", "pair.*", "value"), ["lang", "source", "item"], "left").na.fill(0, ["value"])

    shares = kept.join(F.broadcast(sized), ["lang", "source"]).select("lang", "source", "term", _share("count", "n").alias("p"), _share("total", "lang_n").alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
        .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )

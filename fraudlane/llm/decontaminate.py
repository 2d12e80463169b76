"""Benchmark decontamination by MinHash containment search.

A test item is short, a document may be very long, so the question is which share of the item's
shingles a document contains, not how alike the two are. Items are partitioned by their number of
shingles, and each partition has its own sketch size: the item's shingles with the smallest hashes, one
more than a document may lack. A document that contains enough of the item then holds at least one
sketched shingle, so none is missed. Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import row_key
from fraudlane.sources.sinks import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: A table of up to this many rows of two numbers is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _windows(words: Column, combine) -> Column:
    """``combine`` of every window of words; no window for a text of fewer words."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: combine(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Documents that hold a test item: ``doc_id``, ``item_id``, ``shared_shingles`` and ``containment``.

    Containment is the share of the item's distinct five-word shingles found anywhere in the document,
    ``min_containment`` at least. Case, punctuation and white space do not matter. Null texts and those
    of under five words, items included, match nothing. Every text is judged by itself, with or without an id: where an id
    has two texts, each can be found, and each gives a row.
    """
    # Written once, so that the numbers stay the same whatever reads them.
    named = stored(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    item_words = named.select("item", words_of(F.col("text")).alias("words"))
    shingled = item_words.select("item", F.array_distinct(_windows(F.col("words"), lambda *w: F.concat_ws(" ", *w))).alias("shingles")).where("size(shingles) > 0")
    sized = shingled.withColumn("n", F.size("shingles")).withColumn("needed", F.ceil(F.col("n") * min_containment - 1e-9).cast("int"))
    parts = F.split("shingle", " ")
    item_shingles = stored(
        sized.select("item", "n", "needed", F.explode("shingles").alias("shingle")).withColumn(
            "h", F.xxhash64(*(F.get(parts, F.lit(k)) for k in range(SHINGLE_WORDS)))
        ),
        "item-shingles",
    )
    sketch = (
        item_shingles.groupBy("item", "n", "needed").agg(F.array_sort(F.collect_list("h")).alias("hashes"))
        .select("item", F.explode(F.slice("hashes", F.lit(1), F.col("n") - F.col("needed") + 1)).alias("h"))
    )

    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    hashes = rows.select("doc", words_of(F.col("text")).alias("words")).select("doc", F.explode(_windows(F.col("words"), F.xxhash64)).alias("h"))
    candidates = stored(hashes.join(_small(stored(sketch, "sketches")), "h").select("doc", "item").distinct(), "candidates")

    suspects = rows.join(_small(candidates.select("doc").distinct()), "doc", "left_semi").select("doc", words_of(F.col("text")).alias("words"))
    held = suspects.select("doc", F.explode(_windows(F.col("words"), lambda *w: F.concat_ws(" ", *w))).alias("shingle"))
    found = held.join(_small(item_shingles), "shingle").select("doc", "item", "n", "needed", "shingle").distinct()
    return (
        found.groupBy("doc", "item", "n", "needed").agg(F.count("*").alias("shared_shingles")).where("shared_shingles >= needed")
        .join(candidates, ["doc", "item"], "left_semi").join(named.select("item", "item_id"), "item")
        .select(F.col("doc.id").alias("doc_id"), "item_id", "shared_shingles", (F.col("shared_shingles") / F.col("n")).alias("containment"))
    )

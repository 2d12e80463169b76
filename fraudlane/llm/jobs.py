"""Jobs over a folder of tables: each applies one operator to its whole table.

``documents`` holds texts, ``labels`` marks some of them for quality and toxicity, ``pages`` holds raw
web pages, ``embeddings`` vectors and ``benchmark`` test items.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlane.config import tune, work_dir
from fraudlane.llm import warc
from fraudlane.llm.common import fold, row_key
from fraudlane.llm.decontaminate import find_leaks
from fraudlane.llm.embeddings import near_duplicate_vectors
from fraudlane.llm.html_text import with_main_text
from fraudlane.llm.language import calibrate, fit_language, with_language
from fraudlane.llm.packing import pack_documents
from fraudlane.llm.quality import features_of, fit_quality, with_quality
from fraudlane.llm.secrets import find_secrets
from fraudlane.llm.simhash import simhash_components
from fraudlane.llm.source_divergence import source_divergence
from fraudlane.llm.toxicity import fit_toxicity, with_toxicity
from fraudlane.llm.urls import judge_urls
from fraudlane.sources.sinks import stored
from fraudlane.sources.tables import read_table

#: Quality score from which a document counts as good, and toxicity score from which as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7
#: Kinds of secrets that are counted one by one.
COUNTED_SECRETS = ("assign", "access", "hex")


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file, by default the lower-casing word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, without the parts around the article."""
    pages = read_table(tune(spark), root, "pages")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the language models of allowed and blocked URLs."""
    pages = read_table(tune(spark), root, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "accept_chance")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files, read the archives back and return what each record holds."""
    pages = read_table(tune(spark), root, "pages")
    path = work_dir(spark, "warc")
    warc.write_warc(warc.page_records(pages, "page_id", "url", "html"), path)
    return warc.archived_payloads(spark, path).withColumnRenamed("id", "page_id")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors by cosine."""
    return near_duplicate_vectors(read_table(tune(spark), root, "embeddings").select("vec_id", "embedding"))


def _quality_scores(docs: DataFrame, known: DataFrame, labels: DataFrame, score_col: str) -> DataFrame:
    """``docs`` with their quality scores, learnt from the documents ``known``.

    Each text is measured once, where it lies; the labels are then joined to its few measures.
    """
    measured = stored(known.select("doc_id", features_of(F.col("text")).alias("features")), "quality-measures")
    trusted = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return with_quality(docs, fit_quality(trusted, measured, features_col="features"), score_col=score_col)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with whether it was held out of learning."""
    docs = read_table(tune(spark), root, "documents").select("doc_id", "text")
    scored = _quality_scores(docs, docs.where(fold("doc_id", 5) != 0), read_table(spark, root, "labels"), "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, with whether it was held out of learning."""
    docs = read_table(tune(spark), root, "documents")
    found = with_language(docs, fit_language(docs.where(fold("doc_id", 5) != 0)))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its offending spans, with whether it was held out of learning."""
    docs = read_table(tune(spark), root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    scored = with_toxicity(docs, fit_toxicity(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans"
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(tune(spark), root, "documents"), read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences."""
    return pack_documents(read_table(tune(spark), root, "documents"), tokenizer_definition())


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it is in."""
    return simhash_components(read_table(tune(spark), root, "documents"))


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How each source's words differ from its language's other sources, and its most typical terms."""
    return source_divergence(read_table(tune(spark), root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: numbers of the common kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(tune(spark), root, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = ((F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in COUNTED_SECRETS)
    common = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED_SECRETS))
    return found.select("doc_id", *counts, F.sha2(listed(common).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts, which learns from all of them."""
    scored = _quality_scores(docs, docs, read_table(tune(spark), root, "labels"), "__quality")
    return scored.where(F.col("__quality") >= GOOD_FROM).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that all of them teach; those in another one and those without a letter go."""
    tune(spark)
    model = calibrate(fit_language(docs), docs)
    found = with_language(docs, model, lang_col="__language_found", score_col="__language_score", familiar_col="__familiar")
    return found.where("__familiar").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; of a row that is repeated whole, one copy."""
    tune(spark)
    rows = docs.withColumn("__row", row_key("doc_id", "text"))
    groups = simhash_components(rows, "__row").groupBy("__row").agg(F.first("component_id").alias("kept"), F.count("*").alias("copies"))
    # Only rows that go or are repeated take part in the joins with the texts.
    special = stored(groups.where("__row <> kept OR copies > 1").select("__row", (F.col("__row") == F.col("kept")).alias("stays")), "grouped")
    repeated = rows.join(special.where("stays"), "__row", "left_semi").groupBy("__row").agg(F.first(F.struct(*docs.columns)).alias("doc"))
    return rows.join(special, "__row", "left_anti").select(*docs.columns).unionByName(repeated.select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.withColumn("__row", row_key("doc_id", "text"))
    leaks = stored(find_leaks(rows, read_table(tune(spark), root, "benchmark"), "__row").select(F.col("doc_id").alias("__row")).distinct(), "leaks")
    return rows.join(leaks, "__row", "left_anti").select(*docs.columns)


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The kept documents as packed training sequences."""
    tune(spark)
    return pack_documents(docs, tokenizer_definition())

"""Quality, language and toxicity models: odd texts and held-out accuracy."""

import os
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from fraudlane.llm import jobs
from fraudlane.llm.language import BUCKETS, LENGTHS, calibrate, fit_language, with_language
from fraudlane.llm.quality import estimate_prior, fit_quality, text_features, with_quality
from fraudlane.llm.toxicity import fit_toxicity, forward_backward, with_toxicity

DOCS = "doc_id bigint, text string, score string"
ODD = [(1, None, "kept"), (2, "", "kept"), (3, " \n\t", "kept"), (4, "12 %% !", "kept"), (5, "the cat " * 30_000, "kept"), (5, "the cat " * 30_000, "kept")]


@pytest.fixture(scope="module")
def sf1():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def accuracy(spark, result, root, label, prediction="predicted"):
    labels = spark.read.parquet(f"{root}/{label[0]}.parquet").select("doc_id", F.col(label[1]).alias("truth")).where("truth IS NOT NULL")
    return result.where("held_out").join(labels, "doc_id").agg(F.avg((F.col(prediction) == F.col("truth")).cast("int"))).first()[0]


def test_held_out_quality(spark, sf1):
    assert accuracy(spark, jobs.score_quality(spark, sf1), sf1, ("labels", "quality")) > 0.98


def test_held_out_language(spark, sf1):
    assert accuracy(spark, jobs.identify_languages(spark, sf1), sf1, ("documents", "lang"), "lang_pred") > 0.99


def test_held_out_toxicity_and_folds(spark, sf1):
    result = jobs.score_toxicity(spark, sf1).cache()
    assert accuracy(spark, result, sf1, ("labels", "toxic")) > 0.98
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in result.select("doc_id", "held_out").take(200))


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    model = fit_quality(docs, docs)
    rows = with_quality(docs, model, score_col="quality").collect()
    assert len(rows) == len(ODD) and all(0 <= r["quality"] <= 1 and r["score"] == "kept" for r in rows)
    assert text_features(None) == text_features("")
    assert fit_quality(docs.limit(0), docs) is None
    assert {r["score"] for r in with_quality(docs, None).collect()} == {0.5}
    assert with_quality(docs.limit(0), model).count() == 0


def test_quality_learns_from_every_part(spark):
    # Made-up texts: sentences are good, runs of signs are not.
    good, junk = "The garden of the house number {} is open to all of the people.", "%% {} ## $$ 99 @@ {{}} ||"
    docs = spark.createDataFrame([(i, (junk if i % 4 == 0 else good).format(i)) for i in range(2000)], "doc_id bigint, text string")
    whole, dealt = (fit_quality(docs.where("doc_id % 4 = 1"), docs, part_rows=rows) for rows in (2000, 300))
    for model in (whole, dealt):
        assert abs(model.prior - 0.75) < 0.1
        wrong = with_quality(docs, model).where("(score >= 0.5) <> (doc_id % 4 <> 0)").count()
        assert wrong == 0


def test_labels_are_joined_to_measures_not_texts(spark, tmp_path, monkeypatch):
    # Made-up texts: sentences are good, runs of signs are not.
    good, junk = "The garden of the house number {} is open to all of the people.", "%% {} ## $$ 99 @@ {{}} ||"
    docs = spark.createDataFrame([(i, (junk if i % 4 == 0 else good).format(i)) for i in range(2000)], "doc_id bigint, text string")
    labels = docs.where("doc_id % 4 = 1").select("doc_id", F.lit(1).alias("quality"))
    for name, table in (("documents", docs), ("labels", labels.union(labels))):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    learnt, fit = [], jobs.fit_quality

    def watched(trusted, web, **how):
        learnt.append((trusted.columns, web.columns, trusted.count(), web.count()))
        return fit(trusted, web, **how)

    monkeypatch.setattr(jobs, "fit_quality", watched)
    kept = jobs.keep_good(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(2000) if i % 4]
    assert jobs.score_quality(spark, str(tmp_path)).where("predicted <> cast(doc_id % 4 <> 0 AS int)").count() == 0
    learnable = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 5]
    columns = ["doc_id", "features"]
    assert learnt == [(columns, columns, 500, 2000), (columns, columns, sum(i % 4 == 1 for i in learnable), len(learnable))]


def test_prior_of_a_known_mixture():
    rng = np.random.default_rng(1)
    good, junk = rng.normal(3, 1, 20_000), rng.normal(-3, 1, 3_000)
    assert abs(estimate_prior(good[:10_000], np.concatenate([good[10_000:17_000], junk])) - 0.7) < 0.03


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, "x", None), (4, None, "fr")], "doc_id bigint, text string, lang string")
    model = fit_language(known)
    assert model.languages == ["de", "en"]
    found = {(r["doc_id"], r["lang_pred"]) for r in with_language(spark.createDataFrame(ODD, DOCS), model).collect()}
    assert found == {(1, "und"), (2, "und"), (3, "und"), (4, "und"), (5, "en")}
    assert fit_language(known.limit(0)) is None
    assert {r["lang_pred"] for r in with_language(known, None).collect()} == {"und"}


def test_languages_equal_plain_naive_bayes(spark, sf001):
    """Chances from n-grams counted by their letters; hashing may only shift them a little."""
    import math
    from collections import Counter

    def ngrams(text):
        plain = regex.sub(r"[^\p{L}]+", " ", f" {text} ".lower())
        return Counter(plain[i : i + n] for n in LENGTHS for i in range(len(plain) - n + 1))

    docs = spark.read.parquet(f"{sf001}/documents.parquet").where(r"text RLIKE '\\p{L}' AND lang IS NOT NULL")
    rows = docs.select("doc_id", "text", "lang").collect()
    learnt, counts = [r for r in rows if r["doc_id"] % 2], {}
    for r in learnt:
        counts.setdefault(r["lang"], Counter()).update(ngrams(r["text"]))
    sums = {lang: own.total() + BUCKETS / 2 for lang, own in counts.items()}
    model = fit_language(docs.where("doc_id % 2 = 1"))
    total, n = model.totals([r["text"] for r in rows])
    for r, found, size in zip(rows, total, n, strict=True):
        own = ngrams(r["text"])
        want = [sum(k * math.log((counts[lang][g] + 0.5) / sums[lang]) for g, k in own.items()) for lang in model.languages]
        assert size == own.total() and np.allclose(found / size, np.array(want) / size, atol=0.5)
        assert found.argmax() == np.argmax(want)
        alone = model.totals([r["text"]])[0][0]
        assert np.allclose(alone, found)  # whatever texts stand beside it


def test_texts_in_other_languages_are_unfamiliar(spark, sf1, tmp_path):
    docs = spark.read.parquet(f"{sf1}/documents.parquet")
    other = [  # ordinary sentences in languages that the documents don't hold
        "Tänään on kaunis päivä, ja menemme yhdessä puistoon kävelemään ennen kuin alkaa sataa vettä.",
        "Сегодня прекрасный день, и мы вместе пойдём гулять в парк, пока не начался дождь.",
        "Dzisiaj jest piękny dzień i pójdziemy razem na spacer do parku, zanim zacznie padać deszcz.",
        "今天天气很好，我们一起去公园散步吧，趁着还没有下雨。", "12 34",
    ]
    made = spark.createDataFrame([(-1 - i, text * 5) for i, text in enumerate(other)], "doc_id bigint, text string")
    kept = jobs.keep_known_languages(spark, docs.unionByName(made, allowMissingColumns=True), str(tmp_path))
    assert kept.where("doc_id < 0").count() == 0
    with_letters = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert kept.count() >= 0.999 * with_letters
    for lang in ("de", "fr"):  # learnt without one of the languages, most of its texts go
        rest = docs.withColumn("lang", F.when(F.col("lang") != lang, F.col("lang")))
        gone = docs.where(F.col("lang") == lang).join(jobs.keep_known_languages(spark, rest, str(tmp_path)), "doc_id", "left_anti").count()
        assert gone > 0.9 * docs.where(F.col("lang") == lang).count()


def test_every_document_counts_for_languages(spark):
    texts = ["the house and the garden", "a garden path", "of the people"]
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 3 + 1).cast("int")).alias("text"), F.lit("en").alias("lang"))
    model = fit_language(docs)
    few = fit_language(docs.limit(3))
    counted = np.exp(model.log_chances - model.log_chances.min()) / 2 - 0.5  # the least likely n-gram is one never seen, counted as 0.5
    assert counted.sum() == pytest.approx(20_000 * (np.exp(few.log_chances - few.log_chances.min()) / 2 - 0.5).sum())
    means = np.repeat([t.max() / n for t, n in zip(*model.totals(texts), strict=True)], 20_000)
    usual, low = np.quantile(np.append(means, [model.totals(["zzzz"])[0].max() / model.totals(["zzzz"])[1][0]] * 70), [0.5, 0.001])
    rare = spark.createDataFrame([(-1 - i, "zzzz", "en") for i in range(70)], docs.schema)
    found = calibrate(model, docs.unionByName(rare))
    assert found.usual == pytest.approx(usual, abs=0.001) and found.margin == pytest.approx(1.5 * (usual - low), abs=0.003)


def test_familiarity_is_judged_on_every_document(spark, tmp_path):
    texts = [("the house and the garden", "en"), ("a garden path of the people", "en"), ("der Garten und das Haus", "de"), ("ein Weg im Garten", "de"), ("la maison et le jardin", "fr")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id bigint, text string, lang string").coalesce(1)
    model, means = fit_language(docs), []
    for i, (text, lang) in enumerate(texts):
        total, n = fit_language(docs.where(F.col("doc_id") != i)).totals([text])
        if lang != "fr":  # without its only text, French would not be a language at all
            means.append(total.max() / n[0])
            assert model.mean_unlearnt(text, lang) == pytest.approx(means[-1])
    found = calibrate(model, docs.where("lang <> 'fr'"))
    assert found.usual == pytest.approx(np.median(means), abs=0.001)
    # Documents of a language count whatever their ids.
    held = [i for i in range(2000) if zlib.crc32(str(i).encode()) % 5 == 0]
    rows = [(i, "la maison et le jardin", "fr") if i in held else (i, "the house and the garden", "en") for i in range(2000)]
    assert jobs.keep_known_languages(spark, spark.createDataFrame(rows, docs.schema), str(tmp_path)).count() == 2000


def test_language_beside_a_text_with_null_characters(spark):
    known = spark.createDataFrame([(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de")], "doc_id bigint, text string, lang string")
    texts = ["the garden", "das\0Haus\0\0und", "the house", "der Garten", "and the house"]  # made up; scraped text can hold U+0000
    found = with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1), fit_language(known))
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "en", "de", "en"]


def test_toxic_spans(spark):
    # Invented sentences; the insult stands for any word that only labelled toxic texts hold.
    clean = [(i, f"the garden number {i} is a path for all of the people", 0) for i in range(200)]
    toxic = [(1000 + i, f"the garden number {i} is a path for all of the moron people", 1) for i in range(40)]
    rows = spark.createDataFrame(clean + toxic, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(rows)
    new = spark.createDataFrame([(1, "a path for the moron, moron people"), (2, "a path for all of the people"), *[r[:2] for r in ODD]], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in with_toxicity(new.where("doc_id <> 1 OR text IS NOT NULL"), model).collect()}
    assert found[1]["toxic_spans"] == [[15, 27]] and found[1]["score"] > 0.7
    assert found[2]["toxic_spans"] == [] and all(found[i]["score"] < 0.5 for i in (2, 3, 4, 5))
    assert fit_toxicity(rows.where("toxic = 0")) is None
    assert with_toxicity(new, None).where("score <> 0").count() == 0


def test_forward_backward_against_all_taggings():
    from itertools import product

    odds, steps = np.array([0.5, 2.0, 0.1, 3.0, 7.0]), np.array([[0.3, -0.2], [0.1, 0.6]])
    lengths = np.array([4, 0, 1])
    chances = forward_backward(odds, lengths, steps)[2]
    sums = np.zeros((4, 2))
    for tags in product((0, 1), repeat=4):
        weight = np.prod([odds[i] ** t for i, t in enumerate(tags)]) * np.exp(sum(steps[a, b] for a, b in zip(tags, tags[1:])))
        for i, t in enumerate(tags):
            sums[i, t] += weight
    assert np.allclose(chances[:4], sums[:, 1] / sums.sum(1)) and np.isclose(chances[4], 7 / 8)

import re

import numpy as np
from pyspark.sql import functions as F

from quotewise.llm import language, ngram_model, quality, quality_classifier


def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_languages_are_recognised(spark, data_root):
    docs = documents(spark, data_root)
    model = language.learn_languages(docs.where("doc_id % 4 <> 0"))
    found = language.identify_languages(docs.where("doc_id % 4 = 0 and lang is not null"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark, odd_docs, no_docs):
    found = language.identify_languages(odd_docs, language.learn_languages(odd_docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "und", 3: "und", 4: "und", 5: "de", 6: "und", None: "en"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = language.learn_languages(no_docs)
    assert {r.lang_pred for r in language.identify_languages(odd_docs, nothing).collect()} == {"und"}
    assert language.identify_languages(no_docs, nothing).count() == 0


def test_every_language_has_a_family():
    codes = [f"x{n}" for n in range(201)] + ["en", "de", "fr"]
    families = language.language_families(codes)
    assert sorted(sum(families.values(), [])) == sorted(codes)
    assert ["de", "en"] in families.values() and max(map(len, families.values())) <= language.GROUP_SIZE


def test_predictions_leave_other_columns(spark, odd_docs):
    """Columns named like those that the classifiers use inside keep their values."""
    docs = odd_docs.withColumns({"named": F.lit("a"), "scores": F.lit("b")})
    found = language.identify_languages(docs, language.learn_languages(docs))
    labels = spark.createDataFrame([(1, 1), (5, 0)], "doc_id long, quality int")
    scored = quality_classifier.score_documents(docs, quality_classifier.learn_quality(docs, labels))
    for rows in (found, scored):
        assert {(r.named, r.scores) for r in rows.collect()} == {("a", "b")}


def slow_measures(text):
    text, word = text or "", r"[^\x20\x09-\x0D]+"
    words, windows, seen, repeated = re.findall(word, text), {}, set(), 0
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    for line in text.split("\n"):
        repeated += bool(re.search(word, line)) and line in seen
        seen.add(line)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_of_odd_rows(spark, odd_docs, no_docs):
    for row in quality.with_measures(spark, odd_docs).collect():
        assert tuple(row.measures)[:5] == slow_measures(row.text)
    assert quality.passing_documents(spark, no_docs).count() == 0


def test_perplexity_rejects_another_language_and_junk(spark, data_root):
    """Made-up documents of random letters and of shouted words stand out, and so do symbol runs; nearly all others stay."""
    docs = documents(spark, data_root).where("lang = 'en'").select("doc_id", "text", "lang")
    letters = np.random.default_rng(0).choice(list("qwxzjkvb "), 3000)
    rows = [r for r in docs.collect() if not (m := slow_measures(r.text))[0] < 50 and 2 * m[4] <= m[0]]
    junk = {r.doc_id for r in rows if slow_measures(r.text)[2] > 0.05 * len(r.text)}
    fine = [r for r in rows if r.doc_id not in junk]
    shouted = [(-2 - n, " ".join(w + "!!" for w in r.text.upper().split()), "en") for n, r in enumerate(fine[:20])]
    noise = spark.createDataFrame([(-1, "".join(letters), "en"), *shouted], docs.schema)
    kept = {r.doc_id for r in quality.passing_documents(spark, docs.union(noise)).collect()}
    assert len(junk) > 30 and kept <= {r.doc_id for r in fine} and len(kept) > 0.98 * len(fine)


def test_copies_do_not_narrow_the_band(spark, data_root):
    docs = documents(spark, data_root).where("lang = 'fr'").select("doc_id", "text", "lang")
    good = docs.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality = 1").select("doc_id"), "doc_id")
    copies = good.orderBy("doc_id").limit(1).crossJoin(spark.range(600)).select(F.lit(-1).alias("doc_id"), "text", "lang")
    kept = quality.passing_documents(spark, docs.union(copies))
    assert kept.where("doc_id = -1").count() == 600
    assert kept.join(good.select("doc_id"), "doc_id").count() > 0.9 * good.count()


def test_uncounted_ngrams_are_unknown(spark):
    """No n-gram is taken for another, however many there are."""
    docs = spark.createDataFrame([(1, "abracadabra")], "language long, text string")
    model = ngram_model.fit_ngram_model(spark, ngram_model.count_ngrams(docs, min_documents=1))
    seen = int.from_bytes(b"abra", "big")
    others = seen + np.concatenate([np.arange(1, 200), 8_388_593 * np.arange(1, 200)])
    assert model.look_up(model.grams[-1], 1, np.array([seen]))[1].all()
    assert not model.look_up(model.grams[-1], 1, others)[1].any()


def test_languages_with_models_of_their_own(spark, odd_docs, monkeypatch):
    def measures():
        return sorted((str(r.doc_id), *r.measures) for r in quality.with_measures(spark, odd_docs).collect())

    together = measures()
    monkeypatch.setattr(ngram_model, "MODEL_GRAMS", 1)
    assert measures() == together


def test_smoothed_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "abracadabra " * 5 + "banana band")], "language long, text string")
    model = ngram_model.fit_ngram_model(spark, ngram_model.count_ngrams(docs, min_documents=1))
    for context in (b"abr", b"ban", b"zzz"):
        start = int.from_bytes(context, "big") << 8
        total = np.exp(model.log_probability(1, start + np.arange(256))).sum()
        assert abs(total - 1) < 1e-3


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = documents(spark, data_root), spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality_classifier.learn_quality(docs, labels.where("doc_id % 4 <> 0"))
    scored = quality_classifier.score_documents(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    scores = quality_classifier.score_documents(odd_docs, quality_classifier.learn_quality(odd_docs, labels)).collect()
    assert len(scores) == 8 and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in scores if r.doc_id in (2, 3)} == {0.0}
    assert quality_classifier.learn_quality(no_docs, labels) is None
    assert quality_classifier.score_documents(no_docs, None).count() == 0


def test_ngram_counts_do_not_depend_on_when_they_are_added_up(spark, monkeypatch):
    texts = ["the cat sat on the mat", "the cat ran", None, "a hat on the cat", "the cat ran"]
    docs = spark.createDataFrame([(n % 2, t) for n, t in enumerate(texts * 3)], "language long, text string").coalesce(1)
    whole = sorted(ngram_model.count_ngrams(docs).collect())
    monkeypatch.setattr(ngram_model, "UNSUMMED_GRAMS", 10)
    assert whole and sorted(ngram_model.count_ngrams(docs).collect()) == whole


def test_byte_costs_are_worked_out_once(spark, odd_docs, monkeypatch, capsys):
    read = []
    monkeypatch.setattr(quality, "limits", lambda values, *rest, limits=quality.limits: (read.append(values), limits(values, *rest))[1])
    quality.usual_documents(odd_docs.withColumn("language", F.lit(0).cast("long")))
    read[0].where("value is not null").groupBy("language", "text_hash").agg(F.first("value")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1

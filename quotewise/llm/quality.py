"""Quality rules: simple counts, and a perplexity band for each language.

A document fails the base rules if it has few words or mostly repeats itself.
The others are scored with a language model of the corpus itself. It is counted
over every document whose mix of bytes is usual in its language, so that it does
not learn symbol runs, shouting and other junk as likely text. Each language has
a lower and an upper limit of log perplexity, set around the quartiles of its
distinct texts. Text above the band is unlike the language, text below it is
repetitive or boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import in_small_batches
from quotewise.llm.ngram_model import NgramModel, count_ngrams, distinct_texts, fit_ngram_model, folded, language_ranges
from quotewise.operators.joins import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Width of the band beyond the quartiles, in distances between them. Of documents with quality labels, 98% of
# the good ones lie within 5 and all junk lies beyond 20.
BAND_WIDTH = 8.0
# Least distance of the band's limits from the quartiles, for languages whose texts are nearly alike.
LEAST_MARGIN = 0.2
# The same two for the mean cost of a byte, outside which a document is not counted for the model.
USUAL_WIDTH = 1.5
LEAST_USUAL_MARGIN = 0.02
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"
# Languages with a model of their own, the most frequent; the others share one.
MAX_LANGUAGES = 200

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), np.int64, n)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[place] > 1
    covered = np.zeros(n, dtype=bool)
    for k in range(3):
        covered[k : n - 2 + k] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def measure(text: str | None, language: int, model: NgramModel) -> tuple[int, int, int, int, int, float]:
    """The values of MEASURES for one text."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    return (
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_window_words(words),
        model.log_perplexity(language, text),
    )


def language_numbers(docs: DataFrame) -> Column:
    """A number for each document's language: 1 and up for the most frequent, 0 for NULL and the rest."""
    common = docs.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
    numbers = [F.when(F.col("lang") == r["lang"], n) for n, r in enumerate(common.collect(), 1)]
    return F.coalesce(*numbers, F.lit(0)).cast("long")


def once(function: Callable, returned: str) -> Callable[..., Column]:
    """A pandas function that Spark runs once a row, even where a filter reads its result.

    Spark repeats functions of known outcome for such a filter, and each of the
    two runs then has a Python worker of its own.
    """
    return F.pandas_udf(function, returned).asNondeterministic()


def limits(values: DataFrame, width: float, least: float) -> DataFrame:
    """`of` (a language), `low` and `high`: the quartiles of `value`, widened by `width` times their distance.

    `values` has `language`, `text_hash` and `value`. Copies of a text count
    once, and the limits are at least `least` beyond the quartiles.
    """
    texts = values.where("value is not null").groupBy("language", "text_hash").agg(F.first("value").alias("value"))
    quartiles = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    low, high = F.col("q")[0], F.col("q")[1]
    margin = F.greatest(width * (high - low), F.lit(least))
    found = texts.groupBy(F.col("language").alias("of")).agg(quartiles.alias("q"))
    return found.select("of", (low - margin).alias("low"), (high + margin).alias("high"))


def byte_costs(docs: DataFrame) -> dict[int, np.ndarray]:
    """For each language, the negative log share of every byte in its documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for language, text in distinct_texts(batches):
            times = np.bincount(np.frombuffer(folded(text), np.uint8), minlength=256)
            total[language] = total.get(language, 0) + times
        for language, times in total.items():
            yield pd.DataFrame({"language": language, "byte": np.arange(256), "times": times})

    counted = in_small_batches(docs).select("language", "text").mapInPandas(count, "language long, byte long, times long")
    costs: dict[int, np.ndarray] = {}
    for language, byte, times in counted.groupBy("language", "byte").agg(F.sum("times")).collect():
        costs.setdefault(language, np.zeros(256))[byte] = times + 1
    return {language: -np.log(times / times.sum()) for language, times in costs.items()}


def byte_cost(text: str, costs: np.ndarray) -> float | None:
    """Mean cost of a byte of the text; None for texts with too few words to tell."""
    data = folded(text)
    return float(costs[np.frombuffer(data, np.uint8)].mean()) if data.count(b" ") >= MIN_WORDS - 1 else None


def usual_documents(docs: DataFrame) -> Callable[[int, str], bool]:
    """Whether a text of a language has a mix of bytes that is usual there."""
    costs = byte_costs(docs)

    def cost(texts: pd.Series, languages: pd.Series) -> pd.Series:
        return pd.Series([byte_cost(t or "", costs[n]) for t, n in zip(texts, languages, strict=True)], dtype=float)

    values = docs.select("language", F.xxhash64("text").alias("text_hash"), once(cost, "double")("text", "language").alias("value"))
    usual = {r["of"]: (r["low"], r["high"]) for r in limits(values, USUAL_WIDTH, LEAST_USUAL_MARGIN).collect()}

    def is_usual(language: int, text: str) -> bool:
        value = byte_cost(text, costs[language])
        return value is None or usual[language][0] <= value <= usual[language][1]

    return is_usual


def with_measures(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add `language`, its number, `text_hash` and the struct `measures` (MEASURES) by models of the corpus itself."""
    numbered = docs.withColumn("language", language_numbers(docs)).withColumn("text_hash", F.xxhash64("text"))
    counts, _ = materialize(spark, count_ngrams(numbered, counted=usual_documents(numbered)), "ngram-counts")
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def scored(first: int, last: int) -> DataFrame:
        """The documents of a range of languages, with measures by its model."""
        inside = F.col("language").between(first, last)
        model = spark.sparkContext.broadcast(fit_ngram_model(spark, counts.where(inside)))

        def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for texts, languages in batches:
                rows = [measure(t, n, model.value) for t, n in zip(texts, languages, strict=True)]
                yield pd.DataFrame(rows, columns=names)

        return numbered.where(inside).withColumn("measures", once(score, MEASURES)("text", "language"))

    return reduce(DataFrame.unionAll, [scored(*ends) for ends in language_ranges(counts)])


def base_failed() -> Column:
    """Whether a document has few words, or over half of them in repeated windows."""
    m = F.col("measures")
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def judge(measured: DataFrame, over: DataFrame) -> DataFrame:
    """Add `base_failed` and `kept` to documents with measures.

    The bands come from the documents of `over` that pass the base rules (see
    `limits`).
    """
    value = F.col("measures.log_perplexity")
    passed = over.where(~base_failed()).select("language", "text_hash", value.alias("value"))
    joined = measured.join(  # a row a language
        F.broadcast(limits(passed, BAND_WIDTH, LEAST_MARGIN)), F.col("language") == F.col("of"), "left"
    )
    failed, inside = base_failed(), F.coalesce(value.between(F.col("low"), F.col("high")), F.lit(False))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & inside).drop("of", "low", "high")


def passing_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the base rules and lie in their language's band.

    A NULL or empty text fails; a NULL language is judged with the rare ones;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    whole = docs.select("text", "lang", F.struct(*docs.columns).alias("document"))
    measured = with_measures(spark, whole).where(~base_failed()).select("document", "language", "text_hash", "measures")
    measured, _ = materialize(spark, measured, "measured-documents")  # the bands and the verdict both read it
    return judge(measured, measured).where("kept").select("document.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    measured, _ = materialize(spark, with_measures(spark, docs).select("doc_id", "language", "text_hash", "measures"), "measures")
    return judge(measured, measured).select("doc_id", "measures.*", "base_failed", "kept")

"""Byte n-gram language models with modified Kneser-Ney smoothing, counted and smoothed by Spark.

Each order's n-grams are kept as a sorted array of exact keys with their
probabilities, looked up by binary search, so an n-gram that was not counted is
never taken for another. The arrays grow with the counted n-grams. A model holds
a range of languages, as many as MODEL_GRAMS allows, and only the tasks that
score these languages need it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.llm.batches import in_small_batches
from quotewise.operators.joins import materialize

ORDER = 4
# Distinct n-grams up to which languages share a model (12 bytes each); a larger language has its own.
MODEL_GRAMS = 16_000_000
MIN_DOCUMENTS = 2
# N-grams of single texts that a task holds before it adds them up (24 bytes each, several times over while adding).
UNSUMMED_GRAMS = 250_000
# Digits as one symbol, white space as one symbol. Case stays: shouted text is unlike other text.
FOLD = bytes(ord(" ") if c in b"\t\n\r\x0b\x0c" else ord("0") if c in b"0123456789" else c for c in range(256))


def folded(text: str) -> bytes:
    """A text's bytes as the model sees them."""
    return text.encode("utf-8", "replace").translate(FOLD)


def ngrams(text: str) -> np.ndarray:
    """Each n-gram of a text's bytes as one integer, the first byte highest; the text starts after spaces."""
    codes = np.frombuffer(b" " * (ORDER - 1) + folded(text), dtype=np.uint8).astype(np.int64)
    packed = codes[: len(codes) - ORDER + 1]
    for k in range(1, ORDER):
        packed = packed << 8 | codes[k : len(codes) - ORDER + 1 + k]
    return packed


def distinct_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str]]:
    """Each language and text once; NULL is an empty text."""
    seen: set[int] = set()
    for batch in batches:
        for language, text in zip(batch["language"], batch["text"].fillna(""), strict=True):
            if (key := hash((language, text))) not in seen:
                seen.add(key)
                yield language, text


def count_ngrams(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, counted: Callable[[int, str], bool] = lambda language, text: True
) -> DataFrame:
    """`language` (a small integer), `gram` and `count` over all of `docs` (language, text) that `counted` accepts.

    A text counts once in each task, so that copies do not outweigh the other texts.
    N-grams of fewer than `min_documents` documents are left out: a model that
    knew them would find the one strange document that has them quite likely.
    """

    def summed(parts: list[np.ndarray]) -> np.ndarray:
        """Rows of n-gram, count and documents, added up by n-gram."""
        key, count, documents = np.concatenate(parts, axis=1)
        values, place = np.unique(key, return_inverse=True)
        sums = [np.bincount(place, x, len(values)).astype(np.int64) for x in (count, documents)]
        return np.stack([values, *sums])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, rows = [np.empty((3, 0), np.int64)], 0
        for language, text in distinct_texts(batches):
            if counted(language, text):
                grams, times = np.unique(ngrams(text), return_counts=True)
                parts.append(np.stack([grams | language << 8 * ORDER, times, np.ones_like(times)]))
                rows += len(grams)
                if rows > UNSUMMED_GRAMS:
                    parts, rows = [summed(parts)], 0
        total = summed(parts)
        for at in range(0, total.shape[1], 100_000):
            key, number, documents = total[:, at : at + 100_000]
            gram = key & ((1 << 8 * ORDER) - 1)
            yield pd.DataFrame({"language": key >> 8 * ORDER, "gram": gram, "count": number, "documents": documents})

    schema = "language long, gram long, count long, documents long"
    partial = in_small_batches(docs).select("language", "text").mapInPandas(count, schema).groupBy("language", "gram")
    common = partial.agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return common.where(F.col("documents") >= min_documents).drop("documents")


def discounts(grams: DataFrame) -> DataFrame:
    """The discounts `d1`, `d2` and `d3` for counts of 1, 2 and more, one row a language."""
    times = [F.count_if(F.col("count") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    n1, n2, n3, n4 = (F.col(f"n{k}") for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)

    def discount(k: int, more: F.Column, fewer: F.Column) -> F.Column:
        value = F.when((n1 > 0) & (fewer > 0), k - (k + 1) * y * more / fewer).otherwise(k / 2)
        return F.greatest(F.lit(0.1), F.least(value, F.lit(k - 0.1)))

    return grams.groupBy("language").agg(*times).select(
        F.col("language").alias("of"), discount(1, n2, n1).alias("d1"), discount(2, n3, n2).alias("d2"), discount(3, n4, n3).alias("d3")
    )


def smooth(grams: DataFrame, lower: DataFrame | None) -> DataFrame:
    """Add to each n-gram its probability `p` after its context, and the context's weight `rest` for lower orders.

    `lower` has the probabilities of the next lower order; without it, all 256
    bytes share what is left.
    """
    context = Window.partitionBy("language", "context")  # at most 256 n-grams each
    cut = F.when(F.col("count") == 1, F.col("d1")).when(F.col("count") == 2, F.col("d2")).otherwise(F.col("d3"))
    known = (
        grams.join(F.broadcast(discounts(grams)), F.col("language") == F.col("of"))
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("cut", cut)
        .withColumn("total", F.sum("count").over(context))
        .withColumn("rest", F.sum("cut").over(context) / F.col("total"))
    )
    own = (F.col("count") - F.col("cut")) / F.col("total")
    if lower is None:
        return known.select("language", "gram", "count", "context", "rest", (own + F.col("rest") / 256).alias("p"))
    return known.join(lower, ["language", "suffix"]).select(
        "language", "gram", "count", "context", "rest", (own + F.col("rest") * F.col("lower_p")).alias("p")
    )


def sorted_logs(table: DataFrame, gram: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of (language, n-gram), and the logarithm of `value` for each."""
    key = F.shiftleft("language", 8 * ORDER).bitwiseOR(F.col(gram))
    rows = table.groupBy(key.alias("key")).agg(F.max(value).cast("float").alias("value")).toPandas()
    rows = rows.sort_values("key")
    return rows["key"].to_numpy(np.int64), np.log(rows["value"].to_numpy(np.float32))


@dataclass
class NgramModel:
    """Per order from 1: the n-grams' log probabilities, and the log weights of their contexts."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def log_probability(self, language: int, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of the last byte of each n-gram, from the highest order that knows it."""
        if not order:
            return np.full(len(packed), -np.log(256))
        value, known = self.look_up(self.grams[order - 1], language, packed)
        new = ~known
        if new.any():
            rest, seen = self.look_up(self.contexts[order - 1], language, packed[new] >> 8)
            lower = self.log_probability(language, packed[new] & ((1 << 8 * (order - 1)) - 1), order - 1)
            value[new] = np.where(seen, rest, 0) + lower
        return value

    @staticmethod
    def look_up(table: tuple[np.ndarray, np.ndarray], language: int, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = table
        if not len(keys):
            return np.zeros(len(packed)), np.zeros(len(packed), dtype=bool)
        key = packed | language << 8 * ORDER
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return values[at].astype(float), keys[at] == key

    def log_perplexity(self, language: int, text: str) -> float:
        """Mean negative log probability of a byte of the text; 0 for an empty text."""
        packed, times = np.unique(ngrams(text), return_counts=True)
        return float(-(self.log_probability(language, packed) @ times) / times.sum()) if len(times) else 0.0


def language_ranges(counts: DataFrame) -> list[tuple[int, int]]:
    """First and last numbers of the languages that share a model; together the ranges hold every number."""
    ranges, first, held = [], 0, 0
    for language, grams in counts.groupBy("language").count().orderBy("language").collect():
        if held and held + grams > MODEL_GRAMS:
            ranges.append((first, language - 1))
            first, held = language, 0
        held += grams
    return [*ranges, (first, (1 << 31) - 1)]


def fit_ngram_model(spark: SparkSession, counts: DataFrame) -> NgramModel:
    """The smoothed model of `counts` (language, gram, count).

    Below the highest order an n-gram counts once for each byte it was seen after.
    """
    orders = [counts]
    for k in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        seen = orders[0].groupBy("language", suffix.alias("gram")).agg(F.count(F.lit(1)).alias("count"))
        orders.insert(0, materialize(spark, seen, "ngram-counts")[0])
    grams, contexts, lower = [], [], None
    for k, table in enumerate(orders):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))
        level, _ = materialize(spark, smooth(table.withColumn("suffix", suffix), lower), "ngram-probabilities")
        grams.append(sorted_logs(level, "gram", "p"))
        contexts.append(sorted_logs(level, "context", "rest"))
        lower = level.select("language", F.col("gram").alias("suffix"), F.col("p").alias("lower_p"))
    return NgramModel(grams, contexts)

"""Token totals for every context limit, from one exact histogram of document lengths.

Documents are aggregated by encoded length. Sums over the histogram then give,
for any limit, how many documents fit, how many tokens remain if longer ones are
cut, and the quantiles of length, without reading a text again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.llm.batches import in_small_batches
from quotewise.llm.packing import TOKENIZER, TextEncoder


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """`n_tokens` and `documents`, the number of documents of exactly that length.

    NULL and empty texts have length 0; repeated rows count each; other columns
    are ignored; an empty table gives an empty histogram.
    """

    def lengths(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch]
            ids = (x for at in range(0, len(texts), 500) for x in encoder.encode(texts[at : at + 500]))
            yield pd.Series([len(x) // encoder.width for x in ids], dtype="int64")

    n_tokens = F.pandas_udf(lengths, "long")("text").alias("n_tokens")
    return in_small_batches(docs).select(n_tokens).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Add to each length, taken as a context limit, what the corpus holds at that limit.

    `longer_documents` exceed it, `fitting_tokens` lie in documents that do not,
    `truncated_tokens` remain if longer documents are cut to it, and
    `fitting_share` is the share of documents that fit. The histogram has a row a
    length, so its sums fit one task.
    """
    up_to = Window.partitionBy(F.lit(0)).orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.sum("documents").over(up_to)
    longer = F.sum("documents").over(Window.partitionBy(F.lit(0))) - fitting
    tokens = F.sum(F.col("n_tokens") * F.col("documents")).over(up_to)
    return histogram.select(
        "n_tokens",
        "documents",
        longer.alias("longer_documents"),
        tokens.alias("fitting_tokens"),
        (tokens + F.col("n_tokens") * longer).alias("truncated_tokens"),
        (fitting / (fitting + longer)).alias("fitting_share"),
    )


def totals_at(totals: DataFrame, limits: Sequence[int]) -> DataFrame:
    """`context_limit` and `truncated_tokens` for any limits, whether or not a document has that length."""
    spark = totals.sparkSession
    asked = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    last = F.max(F.struct("n_tokens", "fitting_tokens", "longer_documents")).alias("last")
    below = asked.join(totals, F.col("n_tokens") <= F.col("context_limit"), "left").groupBy("context_limit").agg(last)
    size = totals.agg(F.sum("documents").alias("size"))
    longer = F.coalesce("last.longer_documents", "size", F.lit(0))
    kept = F.coalesce("last.fitting_tokens", F.lit(0)) + F.col("context_limit") * longer
    return below.join(F.broadcast(size)).select("context_limit", kept.alias("truncated_tokens"))  # size is one row


def length_quantiles(totals: DataFrame, shares: Sequence[float]) -> DataFrame:
    """`share` and the smallest length that at least this share of the documents does not exceed."""
    least = [F.min(F.when(F.col("fitting_share") >= s, F.col("n_tokens"))) for s in shares]
    pairs = F.array(*[F.struct(F.lit(float(s)).alias("share"), n.alias("n_tokens")) for s, n in zip(shares, least, strict=True)])
    return totals.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def corpus_context_totals(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Totals of the corpus for every length that a document has, as a context limit."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return context_totals(length_histogram(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))

"""Drop lines that many documents share.

Two Bloom filters hold the keys met once and the keys met twice. Building tasks
fill a pair each and pairs merge exactly: a key in the once-filters of two tasks
has been met twice. Only lines that the second filter suspects are shuffled. The
counts there are exact, so the filters' errors cost time but never a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import in_small_batches, unused_name
from quotewise.operators.joins import materialize

MIN_DOCUMENTS = 10
SPACE = b" \t\n\r\x0b\x0c"
# Bits of a filter: BITS_PER_DOCUMENT for each document (about 10 a line), at most 2^MAX_LOG_BITS.
BITS_PER_DOCUMENT = 128
MIN_LOG_BITS = 16
MAX_LOG_BITS = 30
PROBES = 2
CHUNK = 1 << 16


def line_keys(text: str | None) -> list[bytes]:
    """The key of every line: white space stripped at both ends, A to Z lower-cased, in UTF-8."""
    return [line.strip(SPACE) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]


def probes(keys: list[bytes], log_bits: int) -> np.ndarray:
    """The filter bits of each key, one row a probe."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    shift = np.uint64(64 - log_bits)
    return np.stack([(h * np.uint64(odd)) >> shift for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[:PROBES]])


class SeenTwice:
    """A pair of Bloom filters: keys met at least once, and at least twice."""

    def __init__(self, log_bits: int):
        self.log_bits = log_bits
        self.once = np.zeros(1 << (log_bits - 3), dtype=np.uint8)
        self.twice = np.zeros_like(self.once)

    def add(self, keys: list[bytes]) -> None:
        """Add keys that are distinct among themselves."""
        at = probes(keys, self.log_bits)
        byte, bit = at >> np.uint64(3), np.left_shift(1, at & np.uint64(7)).astype(np.uint8)
        again = ((self.once[byte] & bit) > 0).all(axis=0)
        np.bitwise_or.at(self.twice, byte[:, again], bit[:, again])
        np.bitwise_or.at(self.once, byte, bit)


def merge(once: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pair of filters for the keys of several, given as one row each."""
    seen, again = once[0].copy(), twice[0].copy()
    for a, b in zip(once[1:], twice[1:], strict=True):
        again |= b | (seen & a)
        seen |= a
    return seen, again


def repeated_line_filter(spark: SparkSession, docs: DataFrame) -> tuple[bytes, int]:
    """The filter of keys that at least two documents seem to share, and its size as a power of two.

    Its size follows the number of documents up to 2^MAX_LOG_BITS bits (128 MB), so
    it can be sent to every executor; a corpus beyond that only has more lines
    suspected. As many tasks as the cluster runs at once fill filters, and only
    chunks with a bit set are shuffled.
    """
    log_bits = min(MAX_LOG_BITS, max(MIN_LOG_BITS, (docs.count() * BITS_PER_DOCUMENT).bit_length()))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenTwice(log_bits)
        for batch in batches:
            for text in batch["text"]:
                keys = set(line_keys(text))
                keys.discard(b"")
                if keys:
                    seen.add(list(keys))
        for at in range(0, len(seen.once), CHUNK):
            if seen.once[at : at + CHUNK].any():
                parts = seen.once[at : at + CHUNK].tobytes(), seen.twice[at : at + CHUNK].tobytes()
                yield pd.DataFrame([(at, *parts)], columns=["at", "once", "twice"])

    def join_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
        once, twice = (np.stack([np.frombuffer(x, np.uint8) for x in pdf[c]]) for c in ("once", "twice"))
        return pd.DataFrame([(pdf["at"].iloc[0], merge(once, twice)[1].tobytes())], columns=["at", "twice"])

    builders = in_small_batches(docs).select("text").coalesce(spark.sparkContext.defaultParallelism)
    chunks = builders.mapInPandas(fill, "at long, once binary, twice binary").groupBy("at")
    repeated = np.zeros(1 << (log_bits - 3), dtype=np.uint8)
    for row in chunks.applyInPandas(join_chunks, "at long, twice binary").toLocalIterator():
        repeated[row["at"] : row["at"] + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return repeated.tobytes(), log_bits


def drop_shared_lines(
    spark: SparkSession, docs: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False
) -> DataFrame:
    """`docs` without the lines whose key at least `min_documents` documents hold.

    Adds `n_lines` (before dropping) and `n_dropped`. With `keep_first`, the
    first such line of the document with the smallest id stays. Empty keys never
    count. A NULL or empty text is one empty line; NULL becomes the empty text.
    Repeated rows count as documents of their own and lose the same lines;
    columns named like the two added ones are replaced; an empty table gives an
    empty result.
    """
    bits, log_bits = repeated_line_filter(spark, docs)
    shared = spark.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice = np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                keys = [line_keys(t) for t in part["text"]]
                sizes = [len(k) for k in keys]
                flat = [k for ks in keys for k in ks]
                where = probes(flat, log_bits)
                bit = np.left_shift(1, where & np.uint64(7)).astype(np.uint8)
                hit = np.flatnonzero(((twice[where >> np.uint64(3)] & bit) > 0).all(axis=0))
                row = np.repeat(np.arange(len(part)), sizes)[hit]
                found = pd.DataFrame(
                    {
                        "row_key": part["row_key"].to_numpy()[row],
                        "doc_id": part["doc_id"].to_numpy()[row],
                        "line": hit - np.r_[0, np.cumsum(sizes)][row],
                        "key": [flat[i] for i in hit],
                    }
                )
                found["first"] = ~found.assign(row=row).duplicated(["row", "key"])
                yield found[found["key"] != b""]

    kind = dict(docs.dtypes)["doc_id"]
    named = F.concat_ws("\n", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce("text", F.lit("")))
    row_key, gone = unused_name(docs, "row_key"), unused_name(docs, "lost")
    keyed = docs.drop("n_lines", "n_dropped").withColumn(row_key, F.unhex(F.md5(named)))
    found, _ = materialize(
        spark,
        keyed.select(F.col(row_key).alias("row_key"), "doc_id", "text").mapInPandas(
            suspects, f"row_key binary, doc_id {kind}, line long, key binary, first boolean"
        ),
        "suspected-lines",
    )
    counts = found.groupBy("key").agg(
        F.sum(F.col("first").cast("long")).alias("documents"), F.min(F.struct("doc_id", "line")).alias("origin")
    )
    # Written first, so that the join can send a short list to all tasks, or else split a frequent key.
    common, _ = materialize(spark, counts.where(F.col("documents") >= min_documents), "shared-lines")
    lost = found.join(common, "key")
    if keep_first:
        lost = lost.where(~F.struct("doc_id", "line").eqNullSafe(F.col("origin")))
    lost = lost.groupBy(F.col("row_key").alias(row_key)).agg(F.collect_set("line").alias(gone))

    def cut(text: pd.Series, lost: pd.Series) -> pd.Series:
        kept = []
        for t, lines in zip(text, lost, strict=True):
            drop = set() if lines is None else set(lines)
            kept.append("\n".join([line for i, line in enumerate(t.split("\n")) if i not in drop]) if drop else None)
        return pd.Series(kept, dtype=object)

    whole = F.coalesce("text", F.lit(""))
    to_cut = F.when(F.col(gone).isNotNull(), whole)  # only these texts go to Python
    remaining = F.coalesce(F.pandas_udf(cut, "string")(to_cut, F.col(gone)), whole)
    return (
        keyed.join(lost, row_key, "left")
        .withColumn("n_lines", (F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1).cast("long"))
        .withColumn("n_dropped", F.when(F.col(gone).isNull(), 0).otherwise(F.size(gone)).cast("long"))
        .withColumn("text", remaining)
        .drop(row_key, gone)
    )


def shared_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines, dropped lines and the checksum of what remains for every document of the corpus."""
    left = drop_shared_lines(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

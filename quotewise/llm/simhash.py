"""Near-duplicate documents by SimHash, found at the anchors of a covering code.

Two fingerprints at most `distance` bits apart have a midpoint within half that
distance of both. The anchors are the words of a covering code: every 64-bit
value has a nearest anchor within the covering radius. A fingerprint is copied
to the anchor of every value within half the distance, that is to anchors within
the covering radius plus half the distance, so linked fingerprints always meet
at the anchor of their midpoint and are compared there.

The code joins two perfect 23-bit codes of radius 3, a perfect 15-bit code of
radius 1 and 3 plain bits: 2^38 anchors, about 200 copies of a fingerprint, and
unrelated fingerprints hardly ever meet, whatever the corpus's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.batches import in_small_batches, unused_name
from quotewise.llm.components import components
from quotewise.operators.joins import materialize

SHINGLE_WORDS = 4
DISTANCE = 4
HASH_SEED = 42
# Code blocks: first bit, bits, generator polynomial and covering radius.
CODE = ((0, 23, 0b110001110101, 3), (23, 23, 0b110001110101, 3), (46, 15, 0b10011, 1))
# Bits in the first half of a block.
HALF_BLOCK = 12
# An anchor nearest to more fingerprints than this is split into single midpoints.
ANCHOR_LIMIT = 1024


def shingle_hashes(text: str, words_each: int) -> list[int]:
    """Hashes of a text's word shingles, repeats included; of all its words if they are fewer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    n = max(1, len(words) - words_each + 1)
    stops = ends[words_each - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], HASH_SEED) for a, b in zip([0, *ends[: n - 1]], stops, strict=True)]


def simhash(texts: list[str], words_each: int) -> np.ndarray:
    """64-bit fingerprints: a bit is 1 if set in over half of a text's shingle hashes."""
    hashes = [shingle_hashes(t, words_each) for t in texts]
    n = np.array([len(h) for h in hashes])
    flat = np.fromiter((x for h in hashes for x in h), "<u8", n.sum()).view(np.uint8).reshape(-1, 8)
    row = np.repeat(np.arange(len(texts)) * 256, n)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    counts = [np.bincount(row + flat[:, k], minlength=256 * len(texts)).reshape(-1, 256) @ bits for k in range(8)]
    ones = np.concatenate(counts, axis=1) * 2 > n[:, None]
    return np.packbits(ones, axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and `fp`, the fingerprint as a signed 64-bit integer, of every document."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                fp = simhash([t or "" for t in part["text"]], shingle_words).view(np.int64)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "fp": fp})

    return in_small_batches(docs).select("doc_id", "text").mapInPandas(hash_texts, f"doc_id {dict(docs.dtypes)['doc_id']}, fp long")


def subset_sums(remainders: list[int]) -> np.ndarray:
    """The sum (exclusive or) of every subset of `remainders`, at the number whose bits are the subset."""
    sums = np.zeros(1, dtype=np.uint16)
    for r in remainders:
        sums = np.concatenate([sums, sums ^ np.uint16(r)])
    return sums


@dataclass
class CodeBlock:
    """One block of the covering code. Half a block has a few thousand syndromes, a whole one 8 million."""

    first: int
    bits: int
    low: np.ndarray
    high: np.ndarray
    correction: np.ndarray

    def syndromes(self, values: np.ndarray) -> np.ndarray:
        """The syndromes of this block's bits in 64-bit values, which are the sums of those of its halves."""
        low = (values >> np.uint64(self.first)) & np.uint64((1 << HALF_BLOCK) - 1)
        high = (values >> np.uint64(self.first + HALF_BLOCK)) & np.uint64((1 << self.bits - HALF_BLOCK) - 1)
        return self.low[low] ^ self.high[high]


@lru_cache(maxsize=2)
def code_tables(flips: int) -> tuple[np.ndarray, list[tuple[CodeBlock, np.ndarray]]]:
    """All values of at most `flips` bits, and the code's blocks, each with the syndromes of these values."""
    near = [sum(1 << b for b in bits) for k in range(flips + 1) for bits in combinations(range(64), k)]
    masks, blocks = np.array(near, dtype=np.uint64), []
    for first, bits, generator, radius in CODE:
        degree = generator.bit_length() - 1
        remainders = [1]
        while len(remainders) < bits:
            doubled = remainders[-1] << 1
            remainders.append(doubled ^ generator if doubled >> degree else doubled)
        correction = np.zeros(1 << degree, dtype=np.uint64)
        for k in range(1, radius + 1):
            for error in combinations(range(bits), k):
                correction[reduce(xor, (remainders[b] for b in error))] = sum(1 << b for b in error) << first
        low, high = subset_sums(remainders[:HALF_BLOCK]), subset_sums(remainders[HALF_BLOCK:])
        block = CodeBlock(first, bits, low, high, correction)
        blocks.append((block, block.syndromes(masks)))
    return masks, blocks


def midpoint_anchors(fp: np.ndarray, flips: int) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint all values within `flips` bits, and the nearest anchor of each."""
    masks, blocks = code_tables(flips)
    points = fp[:, None] ^ masks
    anchors = points.copy()
    for block, of_masks in blocks:
        anchors ^= block.correction[block.syndromes(fp)[:, None] ^ of_masks]
    return points, anchors


def linked_in_runs(anchor: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of each anchor as all their near pairs would.

    Rows are in order of anchor. Each fingerprint is compared with the first of
    its anchor; where some stay apart, the rest is searched outwards from each
    fingerprint found, so no list of all pairs arises.
    """
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[start, len(anchor)])
    head = np.repeat(start, size)
    near = np.bitwise_count(fp ^ fp[head]) <= distance
    linked = near & (np.arange(len(fp)) != head)
    a, b = [fp[linked]], [fp[head][linked]]
    apart = np.add.reduceat(~near, start) if len(start) else size
    for at, n in zip(start[(apart > 0) & (size > 2)], size[(apart > 0) & (size > 2)], strict=True):
        rest = fp[at : at + n]
        found = rest[:1]
        rest = rest[1:]
        while len(rest):
            if not len(found):
                found, rest = rest[:1], rest[1:]
            close = np.bitwise_count(rest ^ found[0]) <= distance
            hit = rest[close]
            a.append(hit)
            b.append(np.full(len(hit), found[0]))
            found, rest = np.concatenate([found[1:], hit]), rest[~close]
    return np.concatenate(a), np.concatenate(b)


def near_links(spark: SparkSession, fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints `fp` at most `distance` bits apart."""
    flips = (distance + 1) // 2
    pair = pa.schema([("anchor", pa.int64()), ("fp", pa.int64())])
    link = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def batch_of(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], schema=schema)

    def own_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy().view(np.uint64)
            yield batch_of(pair, midpoint_anchors(fp, 0)[1][:, 0], fp)

    def reached_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                fp = batch.column("fp").to_numpy()[at : at + 256].view(np.uint64)
                anchors = np.sort(midpoint_anchors(fp, flips)[1], axis=1)
                new = np.c_[np.ones(len(fp), dtype=bool), anchors[:, 1:] != anchors[:, :-1]]
                yield batch_of(pair, anchors[new], np.repeat(fp, new.sum(axis=1)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, fp = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        for batch in batches:
            anchor = np.concatenate([anchor, batch.column("anchor").to_numpy()])
            fp = np.concatenate([fp, batch.column("fp").to_numpy().view(np.uint64)])
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0  # the last anchor may go on
            if whole:
                yield batch_of(link, *linked_in_runs(anchor[:whole], fp[:whole], distance))
                anchor, fp = anchor[whole:], fp[whole:]
        if len(anchor):
            yield batch_of(link, *linked_in_runs(anchor, fp, distance))

    def shared_midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                fp = part.column("fp").to_numpy().view(np.uint64)
                points, anchors = midpoint_anchors(fp, flips)
                here = anchors == part.column("anchor").to_numpy().view(np.uint64)[:, None]
                yield batch_of(pair, points[here], np.repeat(fp, here.sum(axis=1)))

    columns = "anchor long, fp long"
    crowded, n_crowded = materialize(
        spark,
        fps.mapInArrow(own_anchor, columns).groupBy("anchor").count().where(F.col("count") > ANCHOR_LIMIT).select("anchor"),
        "crowded-anchors",
    )
    reached = fps.mapInArrow(reached_anchors, columns)
    usual = reached.join(crowded, "anchor", "left_anti") if n_crowded else reached
    links = usual.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "u long, v long")
    if n_crowded:
        # Fingerprints that share a midpoint are linked, and are few: those within half the distance of it.
        points = reached.join(crowded, "anchor", "left_semi").mapInArrow(shared_midpoints, columns)
        heads = points.groupBy("anchor").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        links = links.union(heads.select(F.explode("fps").alias("u"), F.array_min("fps").alias("v")))
    return links


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """`doc_id`, `fp` and `component_id`, the smallest id among the documents linked to it.

    Documents are linked if their fingerprints differ in at most `distance`
    bits, directly or over others. A text without words, or NULL, has
    fingerprint 0 and is linked like any other. Repeated rows each return a row;
    a component whose ids are all NULL has the id NULL; other columns are
    ignored; an empty table gives an empty result.
    """
    hashed, _ = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    fps, _ = materialize(spark, hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(spark, near_links(spark, fps.select("fp"), distance))
    members = fps.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    first = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(members.join(first, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """`docs` with one document of each component, the one with the smallest id.

    Rows that repeat both id and text count as one. Documents without an id stay
    unless they are near-duplicates of one that has an id.
    """
    kept = near_duplicates(spark, docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept_id = unused_name(docs, "kept_id")
    ids = kept.select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    found = near_duplicates(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

"""Find the phrases whose words occur together far more often than apart.

Frequent phrases are mined with a sample first. What is frequent there is
proposed, and one pass over all documents counts the proposed phrases and their
border: phrases that were not proposed while both of their shorter parts were. If
a border phrase turns out frequent, a second pass counts it and all phrases that
only it leads to. The sample saves time; the result does not depend on it.

Proposed phrases are counted by their text. Border phrases are many and nearly all
rare, so they are counted by a 64-bit hash, which can only make them seem more
frequent, and by their text in the second pass. Passes look phrases up in a Bloom
filter, whose errors cost needless counts, never a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.llm.batches import in_small_batches
from quotewise.operators.joins import materialize

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase is dropped for a longer one that has at least this share of its occurrences.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

# Part of the documents in the sample, and the share of the expected count that proposes a phrase there.
SAMPLE_PART = 1 / 8
SAMPLE_SHARE = 0.6

# Marks of the end of a piece, all written as one byte that UTF-8 never has.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
MARK_ENDS = bytes(0xFF if c in PIECE_ENDS else c for c in range(256))
# Bytes of text counted at once.
CHUNK_BYTES = 4 << 20

BITS_PER_PHRASE = 16
MIN_LOG_BITS = 16
MAX_LOG_BITS = 29
SLICE_BYTES = 1 << 16
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
NEXT_WORD = np.uint64(0x100000001B3)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each word of `data`, given where they start and end: a polynomial of its bytes, mixed."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    size = end - start
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(begin, size)
    factor = np.full(size.max(), seed | 1, dtype=np.uint64)
    factor[0] = 1
    letters = data[place + np.repeat(start, size)].astype(np.uint64) + np.uint64(1)
    hashes = np.add.reduceat(letters * np.cumprod(factor)[place], begin)
    hashes = (hashes ^ hashes >> np.uint64(32) ^ np.uint64(seed)) * np.uint64(PROBES[0])
    return hashes ^ hashes >> np.uint64(29)


@dataclass(frozen=True)
class PhraseFilter:
    """A Bloom filter of phrase hashes."""

    bits: np.ndarray
    log_bits: int

    @staticmethod
    def probes(hashes: np.ndarray, log_bits: int) -> list[np.ndarray]:
        return [hashes * np.uint64(odd) >> np.uint64(64 - log_bits) for odd in PROBES]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for at in self.probes(hashes, self.log_bits):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def phrase_filter(phrases: DataFrame, rows: int) -> PhraseFilter:
    """The filter of the `hash` column of `phrases`, put together from slices of SLICE_BYTES.

    Its size follows the number of phrases up to 2^MAX_LOG_BITS bits (64 MB).
    """
    log_bits = min(MAX_LOG_BITS, max(MIN_LOG_BITS, (rows * BITS_PER_PHRASE).bit_length()))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.concatenate(PhraseFilter.probes(batch["hash"].to_numpy().astype(np.uint64), log_bits)).astype(np.int64)
            yield pd.DataFrame({"slice": at // (8 * SLICE_BYTES), "at": at % (8 * SLICE_BYTES)})

    def fill(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(8 * SLICE_BYTES, dtype=np.uint8)
        bits[rows["at"]] = 1
        return pd.DataFrame([(key[0], np.packbits(bits, bitorder="little").tobytes())], columns=["slice", "bits"])

    bits = np.zeros(max(1 << (log_bits - 3), SLICE_BYTES), dtype=np.uint8)
    slices = phrases.select("hash").mapInPandas(places, "slice long, at long").distinct().groupBy("slice")
    for row in slices.applyInPandas(fill, "slice long, bits binary").toLocalIterator():
        bits[row["slice"] * SLICE_BYTES : (row["slice"] + 1) * SLICE_BYTES] = np.frombuffer(row["bits"], np.uint8)
    return PhraseFilter(bits, log_bits)


def no_phrases() -> PhraseFilter:
    return PhraseFilter(np.zeros(SLICE_BYTES, dtype=np.uint8), MIN_LOG_BITS)


def distinct(hashes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of two hashes first stands, and how often it occurs."""
    order = np.argsort(hashes)

    def changes(values: np.ndarray) -> np.ndarray:
        return values[order][1:] != values[order][:-1]

    if (changes(others) & ~changes(hashes)).any():  # two phrases share their first hash
        order = np.lexsort((others, hashes))
    begin = np.flatnonzero(np.r_[True, changes(hashes) | changes(others)])
    return order[begin], np.diff(np.r_[begin, len(order)])


def counted(language: str, text: bytes, known: PhraseFilter, first: PhraseFilter | None, exact: bool) -> Iterator[pd.DataFrame]:
    """Occurrences of phrases in `text`, as `hash`, `lang`, `phrase`, `words` and `n`.

    The first pass, without `first`, counts the phrases of `known` by their text and
    the border by hash. The second has the first one's filter as `first`: it counts
    what that pass found frequent on the border, and whatever it did not reach, all
    by text. Without `exact`, phrases of `known` are left out and the others come as
    hashes. The number of all words comes as a phrase of no words.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    gap = (data == ord(" ")) | (data == ord("\t")) | (data == END[0])
    edges = np.diff(np.r_[True, gap, True].astype(np.int8))
    start, end = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    piece = np.searchsorted(np.flatnonzero(data == END[0]), start)
    seed = xxhash.xxh3_64_intdigest(language.encode())
    words = word_hashes(data, start, end, seed)
    hashes, at = words, np.arange(len(start))
    reached = np.full(len(start) + 1, first is not None)  # by the first pass
    for length in range(1, MAX_WORDS + 1):
        if length > 1:
            leads = np.zeros(len(start) + 1, dtype=bool)
            leads[at] = listed | ~reached[at] if first else listed
            at = np.flatnonzero(leads[:-1] & leads[1:])
            at = at[piece[at] == piece[at + length - 1]]
            if first:
                before, reached = reached, np.zeros_like(reached)
                reached[at] = before[at] & before[at + 1] & first.has(hashes[at]) & first.has(hashes[at + 1])
            shorter, hashes = hashes, np.zeros_like(hashes)
            hashes[at] = shorter[at] * NEXT_WORD + words[at + length - 1]
        here = hashes[at]
        listed = known.has(here)
        border = ~reached[at] if first else ~listed
        by_text = (border | listed) & ~(reached[at] & first.has(here)) if first else listed
        if not exact or not first:
            found, times = np.unique(here[border], return_counts=True)
            yield pd.DataFrame({"hash": found.astype(np.int64), "lang": None, "phrase": None, "words": length, "n": times})
        if exact and by_text.any():
            place = at[by_text]
            used = np.unique(place[:, None] + np.arange(length))
            others = np.zeros_like(words)
            others[used] = word_hashes(data, start[used], end[used], seed ^ PROBES[1])
            other = others[place]
            for k in range(1, length):
                other = other * NEXT_WORD + others[place + k]
            one, times = distinct(hashes[place], other)
            place = place[one]
            ends = end[place + length - 1]
            phrases = [b" ".join(text[s:e].split()) for s, e in zip(start[place].tolist(), ends.tolist(), strict=True)]
            yield pd.DataFrame(
                {"hash": hashes[place].astype(np.int64), "lang": language, "phrase": phrases, "words": length, "n": times}
            )
    if exact and not first:
        yield pd.DataFrame({"hash": [0], "lang": [language], "phrase": [b""], "words": [0], "n": [len(start)]})


def in_chunks(data: bytes) -> Iterator[bytes]:
    """A text in parts of about CHUNK_BYTES, cut at ends of pieces."""
    begin = 0
    while len(data) - begin > CHUNK_BYTES:
        end = data.rfind(END, begin, begin + CHUNK_BYTES) + 1 or data.find(END, begin + CHUNK_BYTES) + 1 or len(data)
        yield data[begin:end]
        begin = end
    yield data[begin:]


def count_phrases(docs: DataFrame, known: PhraseFilter, first: PhraseFilter | None, exact: bool) -> DataFrame:
    """`hash`, `lang`, `phrase`, `words` and `n` over all of `docs` (lang, text), as `counted` gives them."""
    filters = docs.sparkSession.sparkContext.broadcast((known, first))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"], strict=True):
                for data in in_chunks(bytes(text).lower().translate(MARK_ENDS)):
                    held.setdefault(language, []).append(data)
                    sizes[language] = sizes.get(language, 0) + len(data)
                    if sizes[language] > CHUNK_BYTES:
                        yield from counted(language, END.join(held.pop(language)), *filters.value, exact)
                        sizes[language] = 0
        for language, some in held.items():
            yield from counted(language, END.join(some), *filters.value, exact)

    rows = in_small_batches(docs).select("lang", F.col("text").cast("binary").alias("text"))
    counts = rows.mapInPandas(count, "hash long, lang string, phrase binary, words int, n long")
    return counts.groupBy("hash", "lang", "phrase", "words").agg(F.sum("n").alias("n"))


def mine(spark: SparkSession, docs: DataFrame, least: int, known: PhraseFilter, exact: bool) -> tuple[DataFrame, int]:
    """What `count_phrases` finds at least `least` times in `docs`, and the number of rows.

    With `exact`, every frequent phrase is there with its text, and each language
    with its number of words as a phrase of no words. Otherwise only hashes are.
    """

    def frequent(known: PhraseFilter, first: PhraseFilter | None) -> tuple[DataFrame, int]:
        counts = count_phrases(docs, known, first, exact)
        return materialize(spark, counts.where((F.col("n") >= least) | (F.col("words") == 0)), "phrase-counts")

    found, rows = frequent(known, None)
    if found.where("phrase is null").isEmpty():  # nothing frequent on the border
        return found, rows
    more, more_rows = frequent(phrase_filter(found, rows), known)
    return found.unionByName(more), rows + more_rows


def split_words(phrase: Column) -> Column:
    return F.split(phrase, " ")


def joined(words: Column, begin: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, begin, length), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """`lang`, `phrase`, `a`, `l`, `r` and `score` of every frequent phrase of two words or more.

    `a` counts the phrase, `l` and `r` the two parts of the cut with the lowest
    score, SCORE_SCALE * a / (l + r) rounded down.
    """
    longer = frequent.where("words > 1").withColumn("w", split_words(F.col("phrase")))
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", joined(F.col("w"), 1, F.col("k")).alias("left"), joined(F.col("w"), F.col("k") + 1, F.col("words")).alias("right")
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = F.col("a").cast("decimal(20,0)") * F.lit(SCORE_SCALE).cast("decimal(10,0)")
    score = F.call_function("div", wide, F.col("l").cast("decimal(20,0)") + F.col("r").cast("decimal(20,0)"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered(frequent: DataFrame) -> DataFrame:
    """`lang`, `phrase` and `longest_n`, the most occurrences of a longer frequent phrase that holds its words in a row."""
    w = F.col("w")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda begin: joined(w, begin, size)),
        )
    )
    parts = frequent.where("words > 2").withColumn("w", split_words(F.col("phrase"))).select("lang", "n", F.explode(inner).alias("phrase"))
    return parts.groupBy("lang", "phrase").agg(F.max("n").alias("longest_n"))


def collocations(
    spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, sample_part: float = SAMPLE_PART
) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score` (see `scored`).

    `docs` has `lang` and `text`; other columns are ignored. Words are divided by
    spaces and tabs, A to Z are lower-cased, and phrases lie between marks of
    PIECE_ENDS. `n` counts the language's words. A phrase is left out if a longer
    one holds it in at least COVERED_PERCENT of its occurrences.

    A NULL text is empty, a NULL language is NO_LANGUAGE, repeated rows count
    each, ties go to the phrase that comes first in byte order, and an empty table
    gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    least = max(2, int(min_count * sample_part * SAMPLE_SHARE))
    proposed = mine(spark, texts.sample(sample_part, seed=13), least, no_phrases(), exact=False)
    found, _ = mine(spark, texts, min_count, phrase_filter(*proposed), exact=True)
    found = found.where("phrase is not null")
    found = found.withColumn("phrase", F.col("phrase").cast("string"))
    frequent = found.where("words > 0")
    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    kept = scored(frequent).join(covered(frequent), ["lang", "phrase"], "left")
    share = [F.col(c).cast("decimal(20,0)") * F.lit(x).cast("decimal(3,0)") for c, x in (("longest_n", 100), ("a", COVERED_PERCENT))]
    kept = kept.where(F.col("longest_n").isNull() | (share[0] < share[1]))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # A filter on the plain row number lets every task drop all but its own best rows before the shuffle.
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def corpus_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The collocations of every language of the corpus."""
    return collocations(spark, spark.read.parquet(f"{tables}/documents.parquet"))

"""Align the tokens of two tokenizers over the same texts.

Both encode a text to tokens that cover its bytes. Where a token of each ends at
the same byte, the text is cut, so every group between two cuts holds the tokens
of both sides that say the same. Two ids are linked when they share a group, and
a link counts as many documents as hold it.

No token of either side runs past a space that follows a letter or mark, so a
text falls into stretches that align the same way wherever they stand. A worker
aligns the new stretches of a batch together, remembers them, and puts documents
together from them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotewise.llm.batches import in_small_batches
from quotewise.operators.joins import materialize

FIRST_TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
# Stretches of text that a Python worker remembers.
KNOWN_STRETCHES = 500_000
# Linked id pairs whose counts one pass over the texts looks up (12 bytes each).
PAIRS_PER_PASS = 8_000_000
DOCUMENTS_AT_ONCE = 500

# A space, and all up to the next space that does not follow white space.
STRETCH = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
WHOLE = re.compile(r"(?s).+")


# How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level byte-pair vocabulary in a tokenizer file, for ordinary text only."""
    with open(path, encoding="utf-8") as file:
        kept = json.load(file)
    model = kept["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if kept["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path} is not a byte-level vocabulary with its merges in order of id")
    # Such vocabularies write a byte that prints as itself, and the others as U+0100 and up.
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {token["content"] for token in kept["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("first", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Aligner:
    """Aligned stretches of text, each known by a number."""

    def __init__(self, first: str, second: str):
        self.first = byte_level_encoding(first)
        self.second = SentencePieceProcessor(model_file=second)
        self.first_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.max_token_value + 1)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = [np.array(list(map(len, side)), dtype=np.int64) for side in (self.first_bytes, self.second_bytes)]
        joined = any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in (*self.first_bytes, *self.second_bytes))
        self.stretch = WHOLE if joined else STRETCH
        first_ids, second_ids = (list(map(str, range(len(t)))) for t in (self.first_bytes, self.second_bytes))
        # Ids as text, followed by what may come next: a token of the same side, the other side, or the next group.
        self.labels = np.array(
            [x + end for ids, ends in ((first_ids, ",|"), (second_ids, ",;")) for end in ends for x in ids], dtype=object
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        # Tokens of each side, groups and links of every stretch; no tokens where a side does not give the text back.
        self.sizes = np.zeros((4, 0), np.int64)
        self.links = np.zeros(0, np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode and align stretches of text that are not known."""
        ends = np.cumsum([len(x.encode()) for x in new])
        a_ids = np.array(self.first.encode_ordinary("".join(new)), dtype=np.int64)  # no token runs from one into the next
        a_of = np.searchsorted(ends, np.cumsum(self.lengths[0][a_ids]))
        others = self.second.encode([x[1:] for x in new], num_threads=1)  # this side adds the space itself
        if " " in new:  # but not to nothing
            others[new.index(" ")] = [self.second.piece_to_id("▁")]
        b_ids = np.fromiter(chain.from_iterable(others), np.int64)
        b_of = np.repeat(np.arange(len(new)), list(map(len, others)))
        if b"".join([self.second_bytes[i] for i in b_ids.tolist()]) != "".join(new).encode():
            given_back = [b"".join([self.second_bytes[i] for i in ids]) == x.encode() for x, ids in zip(new, others, strict=True)]
            in_a, in_b = (np.array(given_back)[of] for of in (a_of, b_of))
            a_ids, a_of, b_ids, b_of = a_ids[in_a], a_of[in_a], b_ids[in_b], b_of[in_b]
        a, b = self._tokens(a_ids, a_of, self.lengths[0]), self._tokens(b_ids, b_of, self.lengths[1])
        # Every token's start lies in one token of the other side; both directions together give all overlaps.
        covered = pd.merge_asof(a, b, on="start", by="stretch", suffixes=("", "_other"))
        covering = pd.merge_asof(b, a, on="start", by="stretch", suffixes=("", "_other"))
        overlaps = pd.concat([covered, covering])
        cuts = np.sort(overlaps["end"].to_numpy()[overlaps["end"].to_numpy() == overlaps["end_other"].to_numpy()])
        cuts = cuts[np.r_[cuts[1:] != cuts[:-1], np.ones(min(1, len(cuts)), bool)]]
        a["group"], b["group"] = (np.searchsorted(cuts, side["end"].to_numpy()) for side in (a, b))
        links = a[["stretch", "group", "id"]].merge(b[["group", "id"]], on="group", suffixes=("", "_other"))
        groups = a.drop_duplicates("group")
        found = [np.bincount(side["stretch"], minlength=len(new)) for side in (a, b, groups, links)]
        self.texts += self._texts(a, b, found[0] + found[1])
        self.sizes = np.concatenate([self.sizes, found], axis=1)
        self.links = np.r_[self.links, links["id"].to_numpy() * len(self.second_bytes) + links["id_other"].to_numpy()]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))

    @staticmethod
    def _tokens(ids: np.ndarray, stretch: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
        """`id`, `stretch`, `start` and `end` of all tokens, in bytes of the stretches put end to end."""
        end = np.cumsum(lengths[ids])
        return pd.DataFrame({"id": ids, "stretch": stretch, "start": end - lengths[ids], "end": end})

    def _texts(self, a: pd.DataFrame, b: pd.DataFrame, tokens: np.ndarray) -> list[str]:
        """The groups of each stretch as text, such as `1,2|7;3|8,9;`."""
        group = np.r_[a["group"], b["group"]]
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, group))  # stable, so tokens stay in order
        group, side = group[order], side[order]
        last = np.r_[(group[1:] != group[:-1]) | (side[1:] != side[:-1]), np.ones(min(1, len(group)), bool)]
        first, second = len(self.first_bytes), len(self.second_bytes)
        labels = self.labels[np.r_[a["id"], b["id"]][order] + np.where(side == 0, last * first, 2 * first + last * second)]
        ends = np.cumsum(tokens).tolist()
        labels = labels.tolist()
        return ["".join(labels[s:e]) for s, e in zip([0, *ends[:-1]], ends, strict=True)]

    def stretches(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The number of every stretch of the texts, and of the text it lies in.

        Texts without tokens have none: NULL and empty ones, and those that a side does not give back.
        """
        parts = [self.stretch.findall(" " + t) if t else [] for t in texts]
        new = set().union(*parts).difference(self.known)
        if len(new) + len(self.known) > KNOWN_STRETCHES:
            self.forget()
            new = set().union(*parts)
        if new:
            self.learn(list(new))
        number = np.array([self.known[x] for part in parts for x in part], dtype=np.int64)
        row = np.repeat(np.arange(len(parts)), list(map(len, parts)))
        broken = np.zeros(len(parts), dtype=bool)
        broken[row[self.sizes[0, number] == 0]] = True
        return number[~broken[row]], row[~broken[row]]

    def distinct_links(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs and the number of texts that hold each."""
        number, row = self.stretches(texts)
        known = len(self.known)
        row, number = np.divmod(np.unique(row * known + number), max(known, 1))
        sizes = self.sizes[3]
        begin = np.cumsum(sizes) - sizes
        times = sizes[number]
        at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begin[number], times)
        pairs = len(self.first_bytes) * len(self.second_bytes)
        return np.unique(np.unique(np.repeat(row, times) * pairs + self.links[at]) % pairs, return_counts=True)


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def link_counts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """`first_id`, `second_id` and `documents`, how many documents hold the two ids linked."""

    def added(parts: list[np.ndarray]) -> np.ndarray:
        pairs, times = np.concatenate(parts, axis=1)
        pairs, place = np.unique(pairs, return_inverse=True)
        return np.stack([pairs, np.bincount(place, times, len(pairs)).astype(np.int64)])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = aligner(first, second)
        parts, rows = [np.empty((2, 0), np.int64)], 0
        for batch in batches:
            texts = batch["text"].tolist()
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                parts.append(np.stack(tokens.distinct_links(texts[at : at + DOCUMENTS_AT_ONCE])))
                rows += parts[-1].shape[1]
                if rows > 2_000_000:
                    parts, rows = [added(parts)], 0
        pairs, times = added(parts)
        for at in range(0, len(pairs), 100_000):
            a, b = np.divmod(pairs[at : at + 100_000], len(tokens.second_bytes))
            yield pd.DataFrame({"first_id": a, "second_id": b, "documents": times[at : at + 100_000]})

    counted = in_small_batches(docs).select("text").mapInPandas(count, "first_id int, second_id int, documents long")
    return counted.groupBy("first_id", "second_id").agg(F.sum("documents").alias("documents"))


def id_ranges(counts: DataFrame, pairs_per_pass: int) -> list[tuple[int, int]]:
    """First and last `first_id` of ranges that hold up to `pairs_per_pass` pairs each, or a single id."""
    ranges, begin, held = [], 0, 0
    for number, pairs in counts.groupBy("first_id").count().orderBy("first_id").collect():  # a row an id of the vocabulary
        if held and held + pairs > pairs_per_pass:
            ranges.append((begin, number - 1))
            begin, held = number, 0
        held += pairs
    return [*ranges, (begin, (1 << 31) - 1)]


MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def align_tokens(
    spark: SparkSession, docs: DataFrame, first: str, second: str, pairs_per_pass: int = PAIRS_PER_PASS, digest: bool = False
) -> DataFrame:
    """`docs` with the struct `alignment`: its `groups` as text and the values of MEASURES.

    `groups` lists the ids of both sides group by group, as in `1,2|7;3|8,9`; with
    `digest` it is the SHA-256 of that text. `n_best` counts the links whose pair no
    other pair with the same first id beats in documents, and `count_sum` adds up
    the documents of every link's pair.

    A NULL or empty text has no tokens, and neither has one that a tokenizer does
    not give back byte by byte: its values are zeros and its `groups` is empty. A
    repeated row counts as a document of its own; a column named `alignment` is
    replaced; an empty table gives an empty result.
    """
    counts, _ = materialize(spark, link_counts(docs, first, second), "link-counts")
    best = np.ones(1 << 17, np.int64)
    for number, documents in counts.groupBy("first_id").agg(F.max("documents")).collect():  # a row an id of the vocabulary
        best = np.pad(best, (0, max(0, number + 1 - len(best))), constant_values=1)
        best[number] = documents
    common = counts.where("documents > 1")  # a pair that is not listed has one document
    found = docs.select(F.struct(*docs.drop("alignment").columns).alias("document"))
    ranges = id_ranges(common, pairs_per_pass)
    for low, high in ranges:
        rows = common.where(F.col("first_id").between(low, high)).toPandas().sort_values(["first_id", "second_id"])
        table = tuple(rows[c].to_numpy() for c in ("first_id", "second_id", "documents"))
        lookup = spark.sparkContext.broadcast((low, high, best, *table))
        measured = found.withColumn("measured", _measure(first, second, lookup, digest)("document.text"))
        new = F.col("measured")
        if low:  # the links of all ranges add up
            for name in ("n_best", "count_sum"):
                new = new.withField(name, F.col(f"alignment.{name}") + F.col(f"measured.{name}"))
        found = measured.select("document", new.alias("alignment"))
        if (low, high) != ranges[-1]:  # so that no task holds two tables of counts
            found, _ = materialize(spark, found, "aligned-documents")
    return found.select("document.*", "alignment")


def _measure(first: str, second: str, lookup, digest: bool):
    """A function of texts that gives `groups` and MEASURES, with the links of one range of ids counted."""

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = aligner(first, second)
        low, high, best, a, b, documents = lookup.value
        listed = a.astype(np.int64) * len(tokens.second_bytes) + b

        def sums(number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The best links and the documents of all links of each known stretch that occurs, by number."""
            used = np.zeros(len(tokens.known), dtype=bool)
            used[number] = True
            stretch = np.repeat(np.arange(len(used)), tokens.sizes[3])
            mine = used[stretch]
            links, stretch = tokens.links[mine], stretch[mine]
            ids = links // len(tokens.second_bytes)
            inside = (ids >= low) & (ids <= high)
            links, stretch, ids = links[inside], stretch[inside], ids[inside]
            times = np.ones(len(links), np.int64)
            if len(listed):
                at = np.minimum(np.searchsorted(listed, links), len(listed) - 1)
                times = np.where(listed[at] == links, documents[at], 1)
            wins = np.bincount(stretch[times == best[ids]], minlength=len(used))
            total = np.zeros(len(used), np.int64)
            np.add.at(total, stretch, times)
            return wins, total

        for batch in batches:
            texts, parts = batch.tolist(), []
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                some = texts[at : at + DOCUMENTS_AT_ONCE]
                number, row = tokens.stretches(some)
                values = np.zeros((6, len(some)), np.int64)
                for n, per_stretch in enumerate((*tokens.sizes, *sums(number))):
                    np.add.at(values[n], row, per_stretch[number])
                ends = np.cumsum(np.bincount(row, minlength=len(some))).tolist()
                pieces = [tokens.texts[i] for i in number.tolist()]
                groups = ["".join(pieces[s:e])[:-1] for s, e in zip([0, *ends[:-1]], ends, strict=True)]
                if digest:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                names = [part.split()[0] for part in MEASURES.split(", ")]
                parts.append(pd.DataFrame({"groups": groups} | dict(zip(names, values, strict=True))))
            yield pd.concat(parts, ignore_index=True)

    # A function of unknown outcome is not repeated where several columns read its result.
    return F.pandas_udf(measure, f"groups string, {MEASURES}").asNondeterministic()


def document_alignments(spark: SparkSession, tables: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align over every document of the corpus; paths default to TOKENIZER_DIR."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], FIRST_TOKENIZER)
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], SECOND_TOKENIZER)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(spark, docs, first, second, digest=True)
    values = [F.col(f"alignment.{part.split()[0]}") for part in MEASURES.split(", ")]
    return aligned.select("doc_id", *values, F.col("alignment.groups").alias("groups_sha256"))

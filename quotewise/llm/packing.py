"""Pack documents into training sequences, each with the corpus's mixture of sources.

Every source is a queue of documents. Each sequence credits each queue with its
share of the sequence's tokens; the queue sends that many and carries the
fraction it could not send as its deficit. Documents are cut where their queue's
credit ends and go on in the next sequence. So every full sequence holds each
queue's share to within two tokens.

A queue's credit after any sequence follows from its share alone, so a token's
place follows from the number of tokens queued before it. Prefix sums over hash
cells give that number, in place of a sequential scheduler: the deficits carry
across sequences and partitions alike.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewise.llm.batches import in_small_batches
from quotewise.operators.joins import materialize

LENGTH = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Hash cells a queue is summed in.
CELLS = 4096
# Tokens of a sequence that a queue gets at least; sources too small for it share a queue.
MIN_TURN = 16
# Distinct words whose ids an encoder remembers.
KNOWN_WORDS = 500_000
END_OF_WORD = b"\xff"
# Marks that may follow a word. An apostrophe can begin a token with the letters after it.
FINAL_MARKS = ".,:;!?#$%&*"


class TextEncoder:
    """Token ids of whole texts as little-endian bytes, `width` bytes an id.

    Where the vocabulary never joins text across white space, each distinct word
    is encoded once and remembered; other vocabularies encode whole texts.

    Each task makes its own encoder, which is quick, and drops it at its end:
    workers that wait for a task would otherwise all keep their words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each core runs a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = id_width(self.tokenizer.get_vocab_size())
        self.known: dict[str, bytes] = {}
        whole, *parts = self.ids([f"a b\nc, dé.  1 e{FINAL_MARKS}", "a", "b", "c", ",", "dé", ".", "", "1", "e", FINAL_MARKS])
        self.by_word = whole == b"".join(parts)
        self.merge_word = word_merger(json.loads(self.tokenizer.to_str())["model"]) if self.by_word else None
        upper, lower = self.ids(["AB Cd", "ab cd"])
        self.lower_case = upper == lower

    def ids(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.width == 2 else "I"
        return [array(code, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Remember new words.

        Letters and the marks after them are encoded apart in any case, so each is
        encoded once. Lower-case letters need just the vocabulary's merges.
        """
        known, merge, code = self.known, self.merge_word, "H" if self.width == 2 else "I"
        marked, others = [], set()
        for w in words:
            stem = w.rstrip(FINAL_MARKS)
            letters = stem.isalpha()
            if letters and len(stem) < len(w):
                mark = w[len(stem) :]
                marked.append((w, stem, mark))
                if mark not in known:
                    others.add(mark)
                if stem in known:
                    continue
            else:
                stem = w
            if merge and letters and (lower := self.lowered(stem)):
                known[stem] = array(code, merge(lower.encode() + END_OF_WORD)).tobytes()
            else:
                others.add(stem)
        rest = list(others)
        known.update(zip(rest, self.ids(rest), strict=True))
        for w, stem, mark in marked:
            known[w] = known[stem] + known[mark]

    def lowered(self, letters: str) -> str | None:
        """The letters as the vocabulary's merges take them, or None if only the tokenizer can tell."""
        if letters.islower() and (letters.isascii() or is_normalized("NFC", letters)):
            return letters
        # Up to here, each letter is composed and has one lower-case letter, wherever it stands.
        return letters.lower() if self.lower_case and max(letters) < "\u0130" else None

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.ids(texts)
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        same = [t.lower() if self.lower_case and t.isascii() else t for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in same]
        known = self.known
        self.learn(set().union(*split).difference(known))
        return [b"".join(map(known.__getitem__, words)) for words in split]


def word_merger(model: dict) -> Callable[[bytes], list[int]] | None:
    """A fast byte-pair encoder of single words for a vocabulary whose last tokens of a word end in `</w>`.

    The end of a word is written as a byte that UTF-8 never has. None if the
    vocabulary is of another kind or its merges are not in order of id.
    """
    if model["type"] != "BPE" or model.get("end_of_word_suffix") != "</w>":
        return None
    merged = [model["vocab"].get("".join(pair)) for pair in model["merges"]]
    if None in merged or merged != sorted(merged):
        return None
    # Vocabularies write a byte that prints as itself and the others as U+0100 and up.
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {}
    for token, number in model["vocab"].items():
        start = token.removesuffix("</w>")
        if all(c in byte_of for c in start):
            ranks[bytes(byte_of[c] for c in start) + (END_OF_WORD if start != token else b"")] = number
    encoding = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})
    return getattr(encoding, "_encode_single_piece", None)


def id_width(vocabulary: int) -> int:
    """Bytes an id takes: 2 for up to 65,536 ids, else 4."""
    return 2 if vocabulary <= 1 << 16 else 4


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """`doc_id`, `source`, `ids` (bytes), `width` and `n_tokens` of every document, with the end id."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        end = end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [x + end for x in encoder.encode([t or "" for t in part["text"]])]
                yield part[["doc_id", "source"]].assign(
                    ids=ids, width=encoder.width, n_tokens=[len(x) // encoder.width for x in ids]
                )

    kinds = dict(docs.dtypes)
    schema = f"doc_id {kinds['doc_id']}, source {kinds['source']}, ids binary, width int, n_tokens long"
    return in_small_batches(docs).select("doc_id", "source", "text").mapInPandas(encode, schema)


class Schedule:
    """Where the tokens of each queue go, for queues of `sizes` tokens and sequences of `length`.

    Of the first w sequences, the queues up to one that ends at token e of T hold
    floor(w * length * e / T) tokens together. The differences are the queues'
    turns: whole tokens that fill each sequence exactly.
    """

    def __init__(self, sizes: list[int], length: int):
        self.ends = [0, *accumulate(sizes)]
        self.length = length

    def sent(self, sequences: int, end: int) -> int:
        """Tokens that the queues up to `end` have in the first `sequences` sequences."""
        total = self.ends[-1]
        return min(sequences * self.length, total) * end // total

    def turns(self, queue: int, begin: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        """The pieces of `n` tokens that have `begin` before them in their queue.

        Yields each piece's start among the `n`, its length, its sequence and its
        offset there.
        """
        low, high = self.ends[queue], self.ends[queue + 1]
        at, end = begin, begin + n
        sequence = begin * self.ends[-1] // ((high - low) * self.length)  # the turn before, at the earliest
        below, above = self.sent(sequence, low), self.sent(sequence, high)
        while at < end:
            next_below, next_above = self.sent(sequence + 1, low), self.sent(sequence + 1, high)
            taken = min(next_above - next_below, end) - at
            if taken > 0:
                yield at - begin, taken, sequence, next_below - below + at - (above - below)
                at += taken
            sequence, below, above = sequence + 1, next_below, next_above


def source_queues(sizes: DataFrame, length: int) -> tuple[list[str | None], list[int]]:
    """The sources with a queue of their own, and the tokens of each queue.

    `sizes` has `source` and `tokens`. A last queue, if it has tokens, is shared
    by all other sources; it takes in the smallest source above the limit if they
    would fall short of a turn together.
    """
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    large = F.col("tokens") * length >= total * MIN_TURN  # at most length / MIN_TURN sources
    own = sorted(((r["tokens"], r["source"]) for r in sizes.where(large).collect()), key=lambda q: (-q[0], q[1] or ""))
    rest = total - sum(n for n, _ in own)
    if own and 0 < rest * length < total * MIN_TURN:
        rest += own.pop()[0]
    return [source for _, source in own], [n for n, _ in own] + [rest] * (rest > 0)


def queue_places(spark: SparkSession, rows: DataFrame, own: list[str | None]) -> DataFrame:
    """`row_id`, `queue` and `begin`, the tokens before each document of `rows` in its queue.

    `rows` has `row_id`, `source` and `n_tokens`; `own` are the sources with a
    queue of their own. Queues are in order of the rows' hashes, so each source
    is spread evenly over its queue.
    """
    numbers = [F.when(F.col("source").eqNullSafe(F.lit(source)), n) for n, source in enumerate(own)]
    queued = rows.select(
        "row_id",
        "n_tokens",
        F.coalesce(*numbers, F.lit(len(own))).alias("queue"),
        F.pmod(F.xxhash64("row_id"), F.lit(CELLS)).alias("cell"),
    )
    cells = queued.groupBy("queue", "cell").agg(F.sum("n_tokens").alias("cell_tokens"))
    before = Window.partitionBy("queue").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells, _ = materialize(
        spark,
        cells.select("queue", "cell", (F.sum("cell_tokens").over(before) - F.col("cell_tokens")).alias("cell_begin")),
        "pack-queues",
    )
    inside = Window.partitionBy("queue", "cell").orderBy("row_id").rowsBetween(Window.unboundedPreceding, 0)
    return queued.join(cells, ["queue", "cell"]).select(
        "row_id", "queue", (F.col("cell_begin") + F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("begin")
    )


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents and their places in sequences of `length` tokens.

    Returns per piece `doc_id`, `source`, `start` (the document's ids before
    it), `length`, `input_ids` (little-endian unsigned 32-bit), `doc_tokens`,
    `sequence_id` and `offset` in the sequence. Only the last sequence can be
    short. Every other one holds each source's share of the corpus's tokens to
    within two tokens; only sources with a share below `MIN_TURN` tokens a
    sequence, which queue together, keep it across sequences.

    A NULL or empty text is its end id alone; repeated rows are packed each;
    NULL is a source of its own; other columns are ignored; an empty table gives
    no piece.
    """
    tokens, _ = materialize(
        spark, tokenize(docs, tokenizer, end_id).withColumn("row_id", F.monotonically_increasing_id()), "pack-tokens"
    )
    rows = tokens.select("row_id", "source", "n_tokens")
    own, sizes = source_queues(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), length)
    places, schedule = queue_places(spark, rows, own), Schedule(sizes, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4").tobytes()
                for at, n, sequence, offset in schedule.turns(row.queue, row.begin, row.n_tokens):
                    piece = ids[4 * at : 4 * (at + n)]
                    pieces.append((row.doc_id, row.source, at, n, piece, row.n_tokens, sequence, offset))
            yield pd.DataFrame(pieces, columns=names)

    kinds = dict(docs.dtypes)
    schema = (
        f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, input_ids binary, "
        "doc_tokens long, sequence_id long, offset long"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    return tokens.join(places, "row_id").mapInPandas(cut, schema)


def packed_pieces(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document of the corpus lies, with a checksum of its ids."""
    return piece_digests(spark, spark.read.parquet(f"{tables}/documents.parquet"), tokenizer)


def piece_digests(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """`pack` with `ids_crc32` in place of the ids; `tokenizer` defaults to the one in TOKENIZER_DIR."""
    pieces = pack(spark, docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )

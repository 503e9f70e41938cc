import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotewise.llm import alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (alignment.FIRST_TOKENIZER, alignment.SECOND_TOKENIZER)]


def aligned_by_hand(texts, first, second):
    """Groups, as pairs of id lists, of every text, encoded whole and cut token by token."""
    a_side, b_side = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    a_side.encode_special_tokens = True
    a_tokens = alignment.byte_level_encoding(first)
    a_bytes = [a_tokens.decode_single_token_bytes(i) for i in range(a_tokens.max_token_value + 1)]

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        whole = (" " + (text or "")).encode("utf-8", "replace")
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(map(b_bytes, b)) != whole:
            found.append([])
            continue
        ends_a, ends_b = {}, {}
        for ids, ends, size in ((a, ends_a, lambda i: len(a_bytes[i])), (b, ends_b, lambda i: len(b_bytes(i)))):
            at = 0
            for n, i in enumerate(ids, 1):
                at += size(i)
                ends[at] = n
        cuts = sorted(ends_a.keys() & ends_b.keys())
        starts = [0, *cuts[:-1]]
        found.append([(a[ends_a.get(s, 0) : ends_a[e]], b[ends_b.get(s, 0) : ends_b[e]]) for s, e in zip(starts, cuts)])
    return found


def measures_by_hand(groups):
    """The values of `alignment.MEASURES` and the groups' digest for every text."""
    links = [[(a, b) for g in text for a in g[0] for b in g[1]] for text in groups]
    times = Counter(pair for text in links for pair in set(text))
    best = defaultdict(int)
    for (a, _), n in times.items():
        best[a] = max(best[a], n)
    for text, pairs in zip(groups, links):
        named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in text)
        yield (
            sum(len(a) for a, _ in text),
            sum(len(b) for _, b in text),
            len(text),
            len(pairs),
            sum(times[p] == best[p[0]] for p in pairs),
            sum(times[p] for p in pairs),
            hashlib.sha256(named.encode()).hexdigest() if text else "",
        )


def odd_texts():
    pick = random.Random(3)
    marks = [" ", "  ", "   ", "\n", "\n\n  ", ";\r\n", ". ", "'s ", "1", "É", "́", "▁", "<|endoftext|>", "<s>", "\t ", "你好", "\x00", "\x1c ", "　", "🙂", "\xa0 "]
    plain = [m for m in marks if m != "▁"]
    letters = "etaoinshrdluETAOINéàüß"
    made = []
    for n in range(300):
        chosen = marks if n % 5 == 0 else plain
        made.append("".join(pick.choice(chosen) if pick.random() < 0.3 else pick.choice(letters) for _ in range(n)))
    return [None, "", " ", "    ", "\n", "same words here", "same words here", " ▁", *made]


@pytest.mark.parametrize("pairs_per_pass", [alignment.PAIRS_PER_PASS, 500])
def test_alignment_equals_whole_texts_cut_by_hand(spark, paths, monkeypatch, pairs_per_pass):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumnRenamed("n", "now").repartition(3)
    found = {r.now: r.alignment for r in alignment.align_tokens(spark, docs, *paths, pairs_per_pass=pairs_per_pass, digest=True).collect()}
    expected = list(measures_by_hand(aligned_by_hand(texts, *paths)))
    assert sum(x[0] > 0 for x in expected) > 200
    for n, row in enumerate(expected):
        assert (*found[n][1:], found[n][0]) == row, repr(texts[n])


def test_alignment_of_odd_rows(spark, paths, odd_docs, no_docs):
    found = alignment.align_tokens(spark, odd_docs.withColumnRenamed("taken", "alignment"), *paths)
    assert found.columns == [*odd_docs.columns[:-1], "alignment"]
    rows = found.collect()
    assert len(rows) == 8 and {r.text: r.alignment.groups for r in rows}[None] == ""
    assert next(r for r in rows if r.text == "###").alignment.groups.count("|") == 1
    assert alignment.align_tokens(spark, no_docs, *paths).count() == 0


def test_documents_of_the_corpus(spark, data_root, paths):
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignments(spark, f"{data_root}/odd").collect()}
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    expected = measures_by_hand(aligned_by_hand([d.text for d in docs], *paths))
    assert {d.doc_id: row for d, row in zip(docs, expected)} == found

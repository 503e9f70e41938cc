import gc
import os
import random

import numpy as np
import pytest

from quotewise.llm import packing, token_counts


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


@pytest.mark.parametrize("name", [packing.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    encoder = packing.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    pick = random.Random(5)
    marks = [" ", "\n", ". ", ", ", "... ", "'s ", " ", "1", "É", "́", "Σ ", "<|endoftext|>", "\t", "你好"]
    letters = "etaoinshrdluETAOINéàüß"
    texts = ["".join(pick.choice(marks) if pick.random() < 0.2 else pick.choice(letters) for _ in range(300)) for _ in range(300)]
    assert encoder.encode(texts) == encoder.ids(texts)


def test_words_with_marks_and_capitals_are_put_together(tokenizer):
    encoder = packing.TextEncoder(tokenizer)
    # Made-up words: each is letters, then marks.
    words = ["Été", "Été$$$", "ÀB.%%%", "word&&&", "Word,***", "x!!", "Straße?", "Ángel:;", "µ", "ªb#"]
    hard = ["İx$$", "ΑΣ", "ΑΣ.", "e\u0301a!", "E\u0301", "don't.", "a.'s", "1$$", "a1.", "<|endoftext|>.", "a<|endoftext|>", "$$$", "Ā"]
    texts = [*words, *hard, " ".join(words + hard)]
    expected = encoder.ids(texts)
    asked = []
    encoder.ids = lambda some, ids=encoder.ids: (asked.extend(some), ids(some))[1]
    assert encoder.encode(texts) == expected
    assert not {w for w in asked if w[0].isalpha()} & set(words)


def test_pieces_rebuild_every_document(spark, odd_docs, no_docs, tokenizer):
    length = 64
    pieces = packing.pack(spark, odd_docs, tokenizer, length=length).toPandas()
    encoder = packing.TextEncoder(tokenizer)
    expected = sorted(encoder.encode([r.text or ""])[0] + b"\x01\x00" for r in odd_docs.collect())
    one_copy = pieces[pieces.doc_id != 1].sort_values("start").groupby("doc_id", dropna=False)["input_ids"].sum()
    found = [np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in one_copy]
    twice = next(x for x in expected if expected.count(x) == 2 and len(x) > 2)
    assert sorted([*found, twice, twice]) == expected
    assert pieces[pieces.doc_id == 1].length.sum() == len(twice)
    order = pieces.sort_values(["sequence_id", "offset"])
    place = order.sequence_id * length + order.offset
    assert (place.to_numpy() == np.r_[0, np.cumsum(order.length)[:-1]]).all()  # no gap, and only the last is short
    assert packing.pack(spark, no_docs, tokenizer).count() == 0


def test_turns_fill_every_sequence():
    pick = random.Random(3)
    for _ in range(50):
        length, sizes = pick.choice([64, 100]), [pick.randint(900, 9000) for _ in range(pick.randint(1, 6))]
        schedule, total, taken = packing.Schedule(sizes, length), sum(sizes), {}
        for queue, size in enumerate(sizes):
            begin = 0
            while begin < size:  # documents of 1 to 1500 tokens, back to back
                n = min(pick.randint(1, pick.choice([5, 1500])), size - begin)
                pieces = list(schedule.turns(queue, begin, n))
                assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]]
                assert sum(p[1] for p in pieces) == n
                for _, m, sequence, offset in pieces:
                    for k in range(offset, offset + m):
                        assert taken.setdefault(sequence * length + k, queue) == queue
                begin += n
        assert sorted(taken) == list(range(total))
        for start in range(0, total - length, length):
            found = [taken[start + k] for k in range(length)]
            assert all(abs(found.count(q) - length * size / total) < 2 for q, size in enumerate(sizes))


def test_every_window_holds_the_mixture(spark, tokenizer):
    # 20 sources, documents of 5 to 6000 tokens, and two sources too small for a turn of their own.
    rows = [(i, "word " * (6000 if i % 97 == 0 else 5 + i % 300), f"s{i % 20}") for i in range(2000)]
    rows += [(5000, "word " * 40, None), (5001, "word", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(spark, docs, tokenizer).toPandas()
    totals = pieces.groupby("source", dropna=False).length.sum()
    found = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = found.iloc[:-1]
    assert (pieces.groupby("sequence_id").length.sum().iloc[:-1] == packing.LENGTH).all()
    smallest = totals.drop("tiny").drop(np.nan).idxmin()  # queues with the tiny sources
    for source in full.columns.drop(["tiny", smallest]):
        assert (full[source] - packing.LENGTH * totals[source] / totals.sum()).abs().max() < 2


def test_histogram_answers_every_limit(spark, odd_docs, no_docs, tokenizer):
    encoder = packing.TextEncoder(tokenizer)
    lengths = [len(x) // 2 for x in encoder.encode([r.text or "" for r in odd_docs.collect()])]
    totals = token_counts.context_totals(token_counts.length_histogram(odd_docs, tokenizer)).cache()
    assert {r.n_tokens: r.documents for r in totals.collect()} == {n: lengths.count(n) for n in lengths}
    limits = [0, 1, 5, 17, 10**6]
    found = {r.context_limit: r.truncated_tokens for r in token_counts.totals_at(totals, limits).collect()}
    assert found == {x: sum(min(n, x) for n in lengths) for x in limits}
    (half,) = token_counts.length_quantiles(totals, [0.5]).collect()
    assert half.n_tokens == sorted(lengths)[len(lengths) // 2 - 1]
    assert token_counts.context_totals(token_counts.length_histogram(no_docs, tokenizer)).count() == 0


def test_workers_keep_no_encoder(spark, odd_docs, tokenizer):
    def encoders(batches):
        for batch in batches:
            yield batch.assign(id=sum(type(x).__name__ == "TextEncoder" for x in gc.get_objects()))

    packing.tokenize(odd_docs, tokenizer).count()
    token_counts.length_histogram(odd_docs, tokenizer).count()
    tasks = spark.sparkContext.defaultParallelism
    assert spark.range(0, tasks, 1, tasks).mapInPandas(encoders, "id long").agg({"id": "sum"}).first()[0] == 0

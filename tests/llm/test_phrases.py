import random
import re
from collections import Counter, defaultdict

import pytest

from quotewise.llm import phrases


def collocations_by_hand(docs, min_count, top):
    """The phrases of every language, counted one by one, from (lang, text)."""
    total, count = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))  # noqa: B023, E731
            if not any(len(q) > len(p) and 100 * n >= 80 * a and inside(q) for q, n in found.items()):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def made_texts():
    """Made-up texts of few words, with marks, tabs, repeats and phrases that only some texts hold."""
    pick = random.Random(11)
    words = ["the", "The", "cat", "sat", "Él", "é", "mat", "on", "x", "zz"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "!? "]
    texts = [("en", "".join(pick.choice(words) + pick.choice(ends) for _ in range(pick.randrange(60)))) for _ in range(120)]
    rare = "never seen before here never seen before " * 9
    return [*texts, ("es", texts[0][1] * 9), ("en", rare), (None, rare), ("und", "never seen"), (None, None), ("en", ""), ("fr", " \t. ")]


@pytest.mark.parametrize("part", [0.3, 0.0])
def test_collocations_equal_a_count_by_hand(spark, monkeypatch, part):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 300)
    docs = made_texts()
    given = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(4)
    found = [tuple(r) for r in phrases.collocations(spark, given, min_count=5, top=40, sample_part=part).collect()]
    assert sorted(found) == sorted(collocations_by_hand(docs, 5, 40))
    assert {r[0] for r in found} == {"en", "es", "und"}


def test_score_is_exact_beyond_64_bits(spark):
    a, left, right = 9 * 10**17, 10**18, 9 * 10**17 + 1
    rows = [("en", p, len(p.split()), n) for p, n in (("a", left), ("b", right), ("a b", a))]
    found = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found.score == 2_000_000 * a // (left + right)


def test_collocations_of_the_corpus(spark, data_root, no_docs):
    for folder in ("odd", "sf0.001"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("lang", "text").collect()
        found = [tuple(r) for r in phrases.corpus_collocations(spark, f"{data_root}/{folder}").collect()]
        assert sorted(found) == sorted(collocations_by_hand(docs, 30, 2000))
    assert phrases.collocations(spark, no_docs).count() == 0

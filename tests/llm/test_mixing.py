from fractions import Fraction

from pyspark.sql import functions as F

from quotewise.llm import mixing


def test_apportion_gives_seats_to_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 0, "e": 7}
    rows = [(p, p, float(v), seats, seats) for seats in (0, 1, 2, 7, 40) for p, v in votes.items()]
    given = spark.createDataFrame(rows, "party string, name string, votes double, seats int, vote_group int")
    found = {(r.vote_group, r.name): r.quota for r in mixing.apportion(given, "votes", "seats", ["vote_group"]).collect()}
    for seats in (0, 1, 2, 7, 40):
        quotients = sorted(((-Fraction(v, 2 * k + 1), p, k) for p, v in votes.items() if v for k in range(seats)))[:seats]
        assert all(found[seats, p] == sum(q[1] == p for q in quotients) for p in votes)


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = {"a": 100, "b": 1000, "c": 1000, None: 10}
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(totals, (5, 2, 1), 1.5, 2).collect()}
    # a and NULL (weight 5 again) reach twice their size; b and c share the other 2945 words 2 to 1.
    assert found["a"] == 200 and found[None] == 20
    assert abs(found["b"] - 2945 * 2 / 3) < 1e-6 and abs(found["c"] - 2945 / 3) < 1e-6


def test_mix_of_odd_rows(spark, odd_docs, no_docs):
    mixed = [r.asDict(recursive=True) for r in mixing.mix_sources(spark, odd_docs, block_words=1).collect()]
    assert len(mixed) == 8
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mixed)
    assert {r["document"]["doc_id"]: r["size"] for r in mixed}[2] == 0
    assert abs(sum(r["taken"] for r in mixed) - 1.5 * sum(r["size"] for r in mixed)) <= 3
    again = mixing.mix_sources(spark, odd_docs.repartition(7), block_words=1).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in mixing.mix_sources(spark, odd_docs, block_words=1).collect())
    assert mixing.mix_sources(spark, no_docs).count() == 0


def test_mixed_texts_hold_the_words_taken(spark, odd_docs):
    taken = mixing.mix_sources(spark, odd_docs, block_words=3).agg(F.sum("taken")).first()[0]
    texts = mixing.mixed_documents(spark, odd_docs, block_words=3)
    assert texts.columns == odd_docs.columns
    assert texts.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken

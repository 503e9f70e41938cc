import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with NULLs, empty and long texts, repeated rows and a column with a clashing name."""
    rows = [
        (1, "The same line\nThe cat sat on the mat and looked at the moon", "en", "a", 5, "x"),
        (1, "The same line\nThe cat sat on the mat and looked at the moon", "en", "a", 5, "x"),
        (2, None, None, None, None, None),
        (3, "", "en", "b", 0, "x"),
        (4, " \t\n\r\x0b\x0c ", "en", None, 7, None),
        (None, "no id here\nthe SAME line ", "en", "a", 1, "x"),
        (5, "the same LINE\n" + "ünïcödé, words. 1 2 3 <b> " * 3000, "de", "b", 1, "x"),
        (6, "###", None, "b", 3, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

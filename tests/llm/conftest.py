import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, given int, `_doc` int, key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text, lang, source), with more columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(*row, None, "x", 1, 2, "k") for row in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: nulls in every column, empty and long texts, repeated rows and equal texts."""
    long = " ".join(f"word{i % 700}" for i in range(30_000))
    return [
        (1, "a plain text of a few words", "en", "s1"),
        (1, "a plain text of a few words", "en", "s1"),
        (2, "a plain text of a few words", None, None),
        (3, None, "en", "s1"),
        (4, "", None, "s2"),
        (None, "no id here", "en", "s2"),
        (None, None, None, None),
        (5, " \n\t ", "en", "s2"),
        (6, long, "en", "s1"),
        (7, "é" * 50 + " <|end|> ñ \u0085  x", "fr", "s3"),
    ]

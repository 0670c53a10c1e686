import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size int, target string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, copies, and columns named like results."""
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = [None, "", "  \n ", "One two", "one TWO", long, long + " end", "a b c d e f g h i j " * 40, "x*** y### z%%% " * 9]
    rows = [(i, t, None if i % 4 == 0 else "en", None if i % 3 == 0 else f"s{i % 3}", i, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

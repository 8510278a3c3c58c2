import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "word", "One two three four.\nOne two three four.", "é ß 漢字  x", "a" * 30_000]


@pytest.fixture
def odd_docs(spark):
    """Rows made up for the tests: null and repeated ids, repeated rows, odd texts and clashing column names."""
    rows = [(i if i else None, text, f"s{i % 2}", -1, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[5], (5, "another text under the same id", None, None, None)],
                                 "doc_id long, text string, source string, n_words int, n_lines string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, key string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, long and repeated texts, null columns, and columns named like results."""
    words = "the quick brown fox jumps over a lazy dog near the old river bank today"
    rows = [
        (1, words, "en", "a"), (2, words, "en", "a"), (2, words, "en", "a"), (3, None, None, None), (4, "", "en", "b"),
        (5, "12 34 !?", None, "b"), (6, words.upper() + " 日本語 é", "en", None), (7, (words + " ") * 4000, "en", "a"),
        (None, "der schnelle braune fuchs springt über den faulen hund", "de", "b"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

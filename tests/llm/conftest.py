import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests, with columns whose names operators use for themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "x") for i, t, s in rows], TEXT)
    return make

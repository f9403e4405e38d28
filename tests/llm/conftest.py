import pytest

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "word", "Über ÇA va bien ja", "x" * 5000, "emoji 🙂🙂 é \x00 \x1c end",
    "line one\nline two\r\n\tline three  ", "<|endoftext|> it's 12,345.67!!",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from texts; ids follow the order, extra columns carry clashing names."""

    def build(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, None, "src", 1, "n/a") for i, t in zip(ids, texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_words long, key string")

    return build


@pytest.fixture
def odd_texts():
    return list(ODD_TEXTS)

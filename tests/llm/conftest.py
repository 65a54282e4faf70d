import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or longer rows."""
    def build(rows):
        full = [(*r, *("en", "web", None)[len(r) - 2:]) for r in rows]
        return spark.createDataFrame(full, DOCUMENT).repartition(3)
    return build

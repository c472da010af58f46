import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        rows = [(*r, None, None)[:4] for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    return build

import pytest


@pytest.fixture
def docs(spark):
    """Build documents from (doc_id, text, source) rows, with a column that clashes with operators' names."""
    def build(rows):
        return spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, t, s in rows],
                                     "doc_id long, text string, source string, n_chars long, found string")
    return build

import pytest


@pytest.fixture
def texts(spark):
    """Make a documents table from (doc_id, text) pairs, with columns of clashing names."""
    def make(rows, source=None):
        return spark.createDataFrame(
            [(i, t, source(i) if source else "s", None, None, "x", None) for i, t in rows],
            "doc_id long, text string, source string, size long, score double, node string, label string")
    return make

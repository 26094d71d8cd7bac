import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Documents from (doc_id, text) pairs, in a few partitions."""
    def build(rows):
        full = [(i, t, None, "test", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCS).repartition(3) if full else spark.createDataFrame([], DOCS)
    return build

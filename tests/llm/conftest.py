import pytest


@pytest.fixture
def documents(spark):
    """Builds a small ``documents`` table from texts or (text, source) pairs; ids count from 0."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (r, "a") for r in rows]
        return spark.createDataFrame(
            [(i, text, source, "extra") for i, (text, source) in enumerate(rows)],
            "doc_id long, text string, source string, size string",
        )

    return build

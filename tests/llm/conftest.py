from __future__ import annotations

import pytest

from farebox.llm.workers import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


@pytest.fixture(scope="session")
def texts(spark):
    """Makes a table of documents from texts; a further column has a name that operators use themselves."""

    def table(rows):
        return spark.createDataFrame(
            [(i, t, f"s{i % 2}" if i else None, "x") for i, t in enumerate(rows)], "doc_id long, text string, source string, score string"
        )

    return table

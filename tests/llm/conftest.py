import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_package(spark):
    """Python workers import the package from its folder, as they do from shipped files on a cluster."""
    spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, sys.path)])


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts (or rows) to a table of documents with an extra column."""
    def make(texts, source="a"):
        rows = [t if isinstance(t, tuple) else (k, t, source) for k, t in enumerate(texts)]
        return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, source string, score string")
    return make

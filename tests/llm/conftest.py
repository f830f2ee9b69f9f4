"""Made-up documents for the corpus operators: ordinary rows and odd ones."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    def build(rows, lang="en"):
        return spark.createDataFrame([(i, t, lang, "made-up", None if t is None else len(t)) for i, t in rows], SCHEMA)
    return build

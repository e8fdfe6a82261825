"""Small tables built by the tests; the session is the one of the other tests."""

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def texts(spark):
    """A documents table made of (doc_id, text) rows, with columns that operators only pass on."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made", None) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make

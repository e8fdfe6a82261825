"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000


def labelled_sample(documents: DataFrame, labels: DataFrame, usable: Column, rows: int = FIT_ROWS) -> DataFrame:
    """At most ``rows`` documents (distinct texts) with their labels: those labelled rows
    for which ``usable`` holds that come first in an order given by a hash of their id."""
    chosen = (labels.filter(usable).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])

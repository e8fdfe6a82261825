"""Stages of a corpus pipeline: ``(spark, documents, folder of tables)`` to documents.

Every stage judges each row it is given, whether or not it has an id. All but the last return
the columns they got. A null text counts as empty; repeated rows are judged alike; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import bpe, decontaminate, ngram_join, pii, toxicity
from hearthbook.llm.queries import tokenizer_definition
from hearthbook.session import configure


def _scored(docs: DataFrame, added: tuple[str, ...], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` leaves of ``docs``, without the columns that it ``added``; columns
    of ``docs`` with such names are put aside meanwhile."""
    aside = {c: f"_aside_{c}" for c in docs.columns if c in added}
    return step(docs.withColumnsRenamed(aside)).drop(*added).withColumnsRenamed({v: k for k, v in aside.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents whose language is likelier clean than toxic."""
    configure(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{path.rstrip('/')}/labels.parquet"))
    return _scored(docs, ("severity", "toxic"), lambda d: toxicity.score(d, model).filter("not toxic"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates. Of documents
    without an id, which cannot be linked, one of each text stays."""
    configure(spark)
    classes = ngram_join.near_duplicate_classes(docs)
    first = docs.join(classes.filter("component_id = doc_id").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.filter("doc_id is null").dropDuplicates(["text"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold no benchmark item. They are named by a hash of their text, so it
    does not matter whether they have an id."""
    configure(spark)
    named = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = decontaminate.find_items(named, spark.read.parquet(f"{path.rstrip('/')}/benchmark.parquet")).select(F.col("doc_id").alias("found_hash")).distinct()
    return docs.join(found, F.xxhash64(docs.text) == found.found_hash, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with personal data replaced by the names of its kinds."""
    configure(spark)
    masked = _scored(docs, ("spans",), lambda d: pii.find_personal_data(d, masked="text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The token ids of all documents, and whether they decode to the same text."""
    configure(spark)
    definition = tokenizer_definition()
    encoded = bpe.decode_ids(bpe.encode_texts(docs, definition), definition)
    return encoded.select("doc_id", "lang", "source", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))

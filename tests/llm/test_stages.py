"""Pipeline stages on documents that lack an id or a text. All texts are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from hearthbook.llm import stages

PROSE = "one two three four five six seven eight nine ten eleven twelve"


def test_one_of_each_group_stays(spark, texts):
    docs = texts([(1, PROSE), (2, PROSE + " "), (2, PROSE + " "), (3, None), (4, None), (5, "other words"), (None, "no id"), (None, "no id"), (None, None)])
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted([(1, PROSE), (3, None), (4, None), (5, "other words"), (None, "no id"), (None, None)], key=str)


def test_personal_data_is_masked_in_place(spark, texts):
    docs = texts([(1, "write to a@b.org"), (None, "x"), (2, None)])  # made up for the test
    got = stages.mask_personal_data(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in got.collect()} == {(1, "write to <EMAIL>", 16), (None, "x", 1), (2, None, None)}


def clashing(docs):
    return docs.withColumns({c: F.lit(c) for c in ("toxic", "severity", "spans", "found_hash", "item_id", "ids")})


def test_toxic_documents_go(spark, texts, tmp_path):
    rows = [(i, f"you {'vile worthless' if i % 2 else 'kind helpful'} person number{i} said so{i % 7}") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = clashing(texts([*rows, (None, rows[0][1]), (None, rows[1][1]), (900, None), (901, "")]))
    kept = stages.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.toxic for r in kept.collect()} == {"toxic"}
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert {r for r in got if r[0] is not None} >= {r for r in rows if not r[0] % 2} | {(900, None), (901, "")}
    assert (None, rows[0][1]) in got and not any("vile" in (t or "") for _, t in got)


def test_benchmark_copies_go_with_or_without_an_id(spark, texts, tmp_path):
    item = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = clashing(texts([(1, f"some words {item} more"), (None, item), (None, "clean"), (2, "clean"), (3, None), (4, ""), (None, None)]))
    kept = stages.drop_benchmark_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(None, "clean"), (2, "clean"), (3, None), (4, ""), (None, None)], key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_encoded_documents_decode_to_themselves(spark, texts):
    got = stages.encode_documents(spark, clashing(texts([(1, "Two  words\n"), (None, "é"), (2, None)])), "").collect()
    assert len(got) == 3 and all(r.round_trip for r in got) and {r.doc_id: r.n_tokens for r in got}[2] == 0

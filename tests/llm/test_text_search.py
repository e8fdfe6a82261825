import math
import random
from collections import Counter

import pytest

from hearthbook.llm import text_search


def brute_force(rows, queries, k):
    bags = [(i, Counter((t or "").lower().split())) for i, t in rows]
    df, n = Counter(w for _, b in bags for w in b), len(rows)
    mean = sum(sum(b.values()) for _, b in bags) / n
    out = {}
    for q, text in queries:
        scores = []
        for i, b in bags:
            if i is None:
                continue
            norm = 1.2 * (0.25 + 0.75 * sum(b.values()) / mean)
            s = sum(c * math.log(1 + (n - df[w] + 0.5) / (df[w] + 0.5)) * b[w] * 2.2 / (b[w] + norm) for w, c in Counter((text or "").lower().split()).items() if w in b)
            scores += [(-round(s, 9), i)] if s > 0 else []
        out |= {(q, r): i for r, (_, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("group", [1_000_000, 500])
def test_equals_scoring_every_document(spark, texts, monkeypatch, group):
    monkeypatch.setattr(text_search, "GROUP_TERMS", group)
    random.seed(4)
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(3000)]
    rows = [(i, " ".join(random.choices(words, k=random.randint(0, 60)))) for i in range(700)] + [(900, None), (901, ""), (902, "w1 " * 30_000), (903, "W2 w3"), (904, "w2\nw3"), (None, "w1 w2 w3")]
    queries = [(i, t) for i, t in rows if i is not None and i % 20 == 0]
    found = text_search.top_documents(texts(rows), spark.createDataFrame(queries, "query_id long, text string"), k=5).collect()
    assert {(r.query_id, r["rank"]): r.doc_id for r in found} == brute_force(rows, queries, 5)


def test_texts_are_read_once_for_all_groups(spark, texts, monkeypatch, tmp_path):
    monkeypatch.setattr(text_search, "GROUP_TERMS", 200)
    random.seed(5)
    # Made-up texts in two languages that share no word but one.
    rows = [(i, " ".join(["and", *(f"{'ab'[i % 2]}{int(random.paretovariate(0.8))}" for _ in range(40))])) for i in range(300)]
    texts(rows).write.parquet(str(tmp_path / "texts"))
    queries = [(i, t) for i, t in rows if i % 15 == 0]
    found = text_search.top_documents(spark.read.parquet(str(tmp_path / "texts")), spark.createDataFrame(queries, "query_id long, text string"), k=5)
    assert not [f for f in found.inputFiles() if str(tmp_path) in f]
    assert {(r.query_id, r["rank"]): r.doc_id for r in found.collect()} == brute_force(rows, queries, 5)


def test_repeated_rows_take_one_place(spark, texts):
    rows = [(i, "w " * (i + 1) + f"x{i}") for i in range(20)]
    query = spark.createDataFrame([(1, "w")], "query_id long, text string")
    found = text_search.top_documents(texts([r for r in rows for _ in range(3)]).coalesce(1), query, k=10).collect()
    assert len(found) == 10 == len({r.doc_id for r in found}) and sorted(r["rank"] for r in found) == list(range(1, 11))


def test_empty_tables(spark, texts):
    none = spark.createDataFrame([], "query_id long, text string")
    some = spark.createDataFrame([(1, "a")], "query_id long, text string")
    assert text_search.top_documents(texts([]), some).count() == text_search.top_documents(texts([(1, "a")]), none).count() == 0

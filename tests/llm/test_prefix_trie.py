import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearthbook.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    """Every opening of every conversation in a dictionary; subtrees by comparing openings."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node],
                 sum(not children[n] for n in below), saved, digest))
    return out


def rows_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("band", [1, 3, 8])
def test_equals_a_dictionary_of_openings(spark, band):
    random.seed(band)
    # Conversations made up for the test: few different turns, so that many openings are shared.
    said = [("user", "a b"), ("assistant", "c"), ("user", "")]
    made = {c: [random.choice(said) for _ in range(random.choice([0, 1, 4, 9]))] for c in range(9000, 8900, -1)}
    made |= {c: [said[0]] * 7 for c in range(1, 40)}
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows_of(made), SCHEMA), ids, band)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(made)


def test_nulls_repeated_rows_and_clashing_columns(spark):
    rows = [(1, None, None, "x y"), (1, 0, "user", None), (1, 0, "user", None), (2, None, "", "x y"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("7")).withColumn("key", F.lit(1))
    expected = brute_force({1: [("", "x y"), ("user", ""), ("user", "")], 2: [("", "x y")]})
    assert {tuple(r) for r in prefix_trie(turns).collect()} == expected


def test_many_conversations_that_end_together(spark):
    ids = spark.range(10_000).withColumnRenamed("id", "conv_id")
    turns = ids.select("conv_id", F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hello").alias("text"))
    leaf = prefix_trie(turns).filter("depth = 1").first()
    assert leaf.n_convs == 10_000
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, range(10_000))).encode()).hexdigest()


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

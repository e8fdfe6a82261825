import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hearthbook.llm import ngram_join
from hearthbook.llm.ngram_join import near_duplicate_classes


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Union-find over all pairs."""
    sets, root = [shingles(t) for _, t in rows], {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]):
                x, y = find(rows[a][0]), find(rows[b][0])
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for (i, _), s in zip(rows, sets)}


def check(texts, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(texts(rows)).collect()}
    assert got == brute_force(rows)


def test_equals_all_pairs_on_families_of_edited_copies(texts):
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = random.choices(vocabulary, k=random.choice([7, 30, 120, 400]))
        for _ in range(25):
            words = list(base)
            for _ in range(random.randrange(0, 1 + len(base) // 25)):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            rows.append((1000 - len(rows), " ".join(words)))
    check(texts, rows)


@pytest.mark.parametrize("n_main", [1, 900])
def test_large_groups_are_compared_in_bounded_blocks(spark, n_main):
    """A thousand texts with a key in common, the first ``n_main`` of them linked."""
    members = spark.range(1000).select(F.lit(5).alias("key"), F.col("id").alias("rep"), F.greatest("id", F.lit(n_main - 1)).alias("component"))
    sized = members.withColumns({"n": F.lit(1000), "main": F.lit(n_main - 1), "n_main": F.lit(n_main)})
    blocks, met = {}, Counter()
    for r in ngram_join._in_blocks(sized, 100).collect():
        blocks.setdefault(r.block, []).append((r.rep, r.slice))
    for rows in blocks.values():
        slices = {s for _, s in rows}
        met.update(tuple(sorted((a, b))) for (a, x), (b, y) in combinations(rows, 2) if len(slices) == 1 or x != y)
    assert max(map(len, blocks.values())) <= 200 and set(met.values()) == {1}
    assert len(met) == 1000 * 999 // 2 - n_main * (n_main - 1) // 2


def test_equals_all_pairs_when_groups_are_sliced(texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "SLICE_ROWS", 10)
    random.seed(6)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(random.randrange(4)):
            words[random.randrange(60)] = f"v{random.randrange(99)}"
        rows.append((i, " ".join(words)))
    check(texts, rows)


def test_odd_texts(texts):
    check(texts, [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE\ntwo "), (6, "one two three"),
                  (7, "é É"), (8, "É é"), (9, "a b c d e"), (10, "a b c d e f"), (11, "x " * 50_000), (12, "x x x x x")])


def test_empty_table(texts):
    assert near_duplicate_classes(texts([])).count() == 0

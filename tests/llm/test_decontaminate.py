"""All items and texts here are made up for the tests."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from hearthbook.llm import decontaminate
from hearthbook.llm.decontaminate import ItemIndex, edit_distance, edits_allowed, find_items
from hearthbook.llm.shingles import text_slices, word_hashes, word_spans


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_edit_distance():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(4, size=rng.integers(0, 9)) for _ in range(2))
        assert edit_distance(a, b) == plain_distance(a, b)


def test_finds_edited_items_and_nothing_else(spark, texts):
    random.seed(3)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(random.choices(words, k=random.randint(14, 59)))) for i in range(30)]
    rows, planted = [], set()
    for d in range(300):
        text = random.choices(words, k=random.randint(0, 200))
        if d % 2:
            item, copy = items[d % 30][0], items[d % 30][1].upper().split()
            for _ in range(random.randint(0, edits_allowed(len(copy)))):
                place = random.randrange(len(copy))
                copy[place:place + 1] = random.choice([[], ["new"], [copy[place], "new"]])
            at = random.randint(0, len(text))
            text[at:at] = copy
            planted.add((d, item))
        rows.append((d, "\n ".join(text)))
    found = find_items(texts(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= planted and len(got) >= 0.97 * len(planted)
    for r in found:
        window = dict(rows)[r.doc_id].lower().split()[r.first_word:r.first_word + r.n_words]
        assert plain_distance(dict(items)[r.item_id].split(), window) == r.distance


@pytest.mark.parametrize("length", [59, 100, 200])
@pytest.mark.parametrize("kinds", ["-", "-+x"])
def test_finds_copies_with_all_allowed_edits(length, kinds):
    random.seed(length)
    items = [[f"i{i}w{j}" for j in range(length)] for i in range(100)]
    index = ItemIndex(list(range(100)), [" ".join(item) for item in items])
    found = 0
    for i, item in enumerate(items):
        changed = set(random.sample(range(length), edits_allowed(length)))
        copy = [w for j, word in enumerate(item) for w in ({"-": [], "+": ["new", word], "x": ["new"]}[random.choice(kinds)] if j in changed else [word])]
        text = [f"a{j}" for j in range(50)] + copy + [f"b{j}" for j in range(50)]
        ((_, data, offsets),) = text_slices(pa.array([" ".join(text)]))
        found += i in index.find(word_hashes(data, *word_spans(data, offsets)[:2]))
    assert found >= 97


def test_odd_rows(spark, texts):
    items = spark.createDataFrame([(1, "a b"), (2, None), (3, ""), (None, "x"), (4, "same"), (4, "same")], "item_id long, text string")
    rows = texts([(1, None), (2, ""), (3, "a c b"), (4, "x a  B x"), (4, "x a  B x"), (5, "q " * 100_000 + "same")])
    assert sorted((r.doc_id, r.item_id, r.distance) for r in find_items(rows, items).collect()) == [(4, 1, 0), (5, 4, 0)]
    assert find_items(texts([]), items).count() == find_items(rows, items.limit(0)).count() == 0


def test_index_stays_small():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(20_000):05d}" for _ in range(rng.randint(14, 59))) for _ in range(1000)]
    index = ItemIndex(list(range(1000)), texts)
    assert len(pickle.dumps(index)) < 10 * sum(map(len, texts))


def test_items_in_several_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", 100)
    items = [(i, " ".join(f"i{i}w{j}" for j in range(20))) for i in range(12)]
    rows = texts([(i, f"before {text} after") for i, text in items] + [(99, "nothing of the kind")])
    found = find_items(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(i, i, 0) for i in range(12)]

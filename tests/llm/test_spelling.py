import random
import re
from collections import Counter

import numpy as np
import pytest

from hearthbook.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(texts):
    lowered = ("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    forms, out = {}, {}
    for w, n in counts.items():
        close = [(-counts[o], o) for o in counts if near(w, o)]
        best = min(close, default=None)
        forms[w] = best[1] if best and -best[0] >= 10 * n else None
        out[w] = [n, len(close), forms[w] and counts[forms[w]]]
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w])
    return out


def check(texts, rows):
    got = spelling.spelling_variants(texts(list(enumerate(rows))))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = [tuple(r) for r in got.collect()]
    assert len({r[0] for r in found}) == len(found)
    assert {r[0]: r[1:] for r in found} == brute_force(rows)


def misspelt_texts(letters="abcdéÉ", stems=30):
    """Texts made up for the test: few stems, with a letter lost, added or replaced now and then."""
    words = ["".join(random.choices(letters, k=random.choice([7, 8, 9, 12]))) for _ in range(stems)]
    texts = []
    for word in words:
        for edits in [0] * random.choice([3, 40, 400]) + [1] * 30 + [2] * 10:
            w = word
            for _ in range(edits):
                i = random.randrange(len(w))
                w = w[:i] + random.choice(["", random.choice(letters), w[i] + random.choice(letters)]) + w[i + 1:]
            texts.append(w if random.random() < 0.9 else w.upper())
    random.shuffle(texts)
    return [" ".join(texts[k:k + 50]) for k in range(0, len(texts), 50)]


def test_equals_all_pairs(texts):
    random.seed(1)
    check(texts, misspelt_texts())


@pytest.mark.parametrize("cell", [5, 60])
def test_small_cells_lose_no_pair(texts, monkeypatch, cell):
    random.seed(cell)
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF", 2)
    check(texts, misspelt_texts())


def test_odd_texts(texts):
    check(texts, [None, "", "short words only", "ab1cdefgh abcdefg-abcdefg ABCDEFG", "Straße straße STRASSE strasse", "x" * 70_000 + " " + "x" * 70_000,
                  "x" * 69_999 + " " + "x" * 69_999, "éclairs Éclairs éclairs Éclairs", "aaaaaaa " * 500 + "aaaaaaaa " * 50 + "aaaaaaaaa " * 5])


def test_empty_table(texts):
    assert spelling.spelling_variants(texts([])).count() == 0


def test_words_of_equal_counts_share_a_leaf():
    tree, leaves = spelling.build_tree(np.ones((50, 256), dtype=int), 4)
    assert tree == 0 and len(leaves[0]) == 50

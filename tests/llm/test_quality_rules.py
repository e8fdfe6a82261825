import math
import random
import re

from pyspark.sql import functions as F

from hearthbook.llm import quality_rules
from hearthbook.llm.quality_rules import few_seen_chance, judge_quality

LABELS = "doc_id long, quality int"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_equal_a_plain_version(spark, texts):
    random.seed(3)
    made = [None, "", " \n\n", "a\n\na\n a\na", "x " * 9, "é<>b # ü|\tÉ" * 30, "w " * 30_000]
    for _ in range(60):
        words = random.choices(["a", "é", "ccc", "#x", "\n", "one two three\n", "a b c d e f g h i j\n"], k=random.randrange(80))
        made.append(random.choice(["", " "]).join(words))
    got = judge_quality(texts(list(enumerate(made))), spark.createDataFrame([], LABELS))
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got.collect()}
    assert found == {i: counts(t) for i, t in enumerate(made) if i != 6} | {6: (30_000, 30_000, 0, 0, 30_000, True)}
    assert got.filter("kept = base_failed").count() == 0


def test_binomial_chance_is_exact():
    for k, m, p in [(0, 10, .1), (3, 100, .05), (40, 1000, .05)]:
        assert math.isclose(few_seen_chance(k, m, p), sum(math.comb(m, i) * p**i * (1 - p)**(m - i) for i in range(k + 1)), rel_tol=1e-9)
    assert few_seen_chance(5, 100, .05) == 1.0 and 0 < few_seen_chance(99_000, 10_000_000, .01) < 1e-2


def documents(spark, rows):
    """Documents made up for the test: (doc_id, lang, how many of its 100 different words hold a symbol)."""
    made = [(i, lang, " ".join(f"{'#' if j < n else 'w'}ord{j}" for j in range(100))) for i, lang, n in rows]
    return spark.createDataFrame(made, "doc_id long, lang string, text string").withColumn("cutoffs", F.lit(1)).withColumn("kept", F.lit("no"))


def test_cutoffs_keep_good_documents_of_each_stratum(spark):
    random.seed(8)
    rows = [(i, "en" if i % 2 else None, random.choice([0, 1, 2]) + (20 if i % 2 else 0)) for i in range(4000)]
    rows += [(i, "en" if i % 2 else None, 90) for i in range(4000, 4100)] + [(i, "rare", 90) for i in range(4100, 4110)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 4000)] + [(i, 0) for i in range(4000, 4100)] + [(None, 1), (7, None)], LABELS)
    got = {r.doc_id: r for r in judge_quality(documents(spark, rows), labels).collect()}
    assert sum(not got[i].kept for i in range(4000)) <= 4000 * quality_rules.MAX_FALSE
    assert not any(got[i].kept for i in range(4000, 4100)) and "symbols" in got[4000].rejected_by
    assert all(got[i].kept for i in range(4100, 4110))  # too few labels for a cutoff


def test_conflicting_labels_and_few_labels_reject_nothing(spark):
    rows = [(i, "en", i % 3) for i in range(50)] + [(1, "en", 1)]
    labels = spark.createDataFrame([(i, q) for i in range(50) for q in (0, 1)], LABELS)
    got = judge_quality(documents(spark, rows), labels)
    assert got.count() == 51 and got.filter("not kept").count() == 0


def test_empty_table(spark):
    assert judge_quality(documents(spark, [(1, "en", 0)]).limit(0), spark.createDataFrame([], LABELS)).count() == 0

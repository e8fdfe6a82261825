"""All addresses here are made up for the tests."""

from hearthbook.llm.url_filter import judge_urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
SCHEMA = "page_id long, url string, bad boolean, host int"


def judged(spark, rows):
    return {r.page_id: r for r in judge_urls(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA), RULES).collect()}


def test_longest_rule_wins_and_odd_urls(spark):
    got = judged(spark, [(1, "http://A.Example.COM/en/x?q#f", None), (2, "https://x.www.example.com/en/", None), (3, "http://example.com/EN/", None),
                         (4, "ftp://notnet/es/a", None), (5, "http://net/es/a://b", None), (6, None, True), (7, "no scheme/en/", True), (8, "http://a.com", None),
                         (9, "http://a.com?x=/en/", None), (10, "", None), (11, "x://" + "y/" * 20_000, None)])
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in got.items() if i < 11} == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"), 2: ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("example.com", "/EN/", "com/", "allow"), 4: ("notnet", "/es/a", None, "allow"), 5: ("net", "/es/a://b", "net/es/", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("a.com", "", None, "allow"), 9: ("a.com", "", None, "allow"), 10: ("", "", None, "allow")}
    assert len(got) == 11


def test_bad_branches_are_rejected_and_like_ones_merged(spark):
    rows = [(i, f"http://a.org/{'spam' if i % 2 else 'news'}/{i}.html", bool(i % 2) if i < 150 else None) for i in range(200)]
    rows += [(1000 + i, f"http://b.org/{'xyz'[i % 3]}/{i}", False) for i in range(60)]
    got = judged(spark, rows)
    assert all(got[i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert {got[i].template for i in (0, 1)} == {"a.org/news/*", "a.org/spam/*"}
    assert {got[1000 + i].template for i in range(60)} == {"b.org/*/*"}


def test_empty_table(spark):
    assert judged(spark, []) == {}

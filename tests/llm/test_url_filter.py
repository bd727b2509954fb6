from __future__ import annotations

from collections import Counter
from math import log2

from pyspark.sql import functions as F

from retentia.llm.queries import URL_RULES
from retentia.llm.url_filter import entropy, judge_urls

SCHEMA = "page_id long, url string, host string, verdict string"


def test_rules_hosts_and_paths(spark):
    cases = {
        "http://A.Example.COM/en/1?x=/y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/x#t": ("m.www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/ES/a": ("x.net", "/ES/a", None, None),
        "http://x.com": ("x.com", "", None, None),
        "http://x.com?to=http://y.net/es/": ("x.com", "", None, None),
        "x.com/en/": ("", "", None, None),
        "a\nb://H\u00c9/p": ("h\u00c9", "/p", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x", "y") for i, url in enumerate(cases)]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), URL_RULES).collect()}
    for i, (url, (host, path, rule, verdict)) in enumerate(cases.items()):
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), url
        assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_trees_learn_from_labels(spark):
    rows = [(i, f"http://site{i % 7}.org/{'a' * (i % 5)}/" + (f"{i * 7919}?id={i}&ref={i}" if i % 2 else "about"), None, None) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    label = F.when(F.col("page_id") >= 200, F.lit(None)).when(F.col("page_id") % 2 == 1, F.lit("block")).otherwise(F.lit("allow"))
    found = judge_urls(df, [], label).filter("page_id >= 200").collect()
    assert sum(r["verdict"] == ("block" if r["page_id"] % 2 else "allow") for r in found) > 190


def test_suffixes_outside_the_sample_are_known(spark):
    rows = [(i, f"http://site.s{100 + i % 200}/page", None, None) for i in range(3000)]
    wanted = F.when(F.col("page_id") % 200 % 3 == 0, F.lit("block")).otherwise(F.lit("allow"))
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), [], F.when(F.col("page_id") < 2000, wanted), sample_urls=200).filter("page_id >= 2000")
    assert found.filter(F.col("verdict") == wanted).count() == 1000


def test_unknown_suffixes_are_judged_by_how_the_url_is_written(spark):
    # Made-up URLs: seven in ten are blocked, those with parameters; new suffixes come only after training.
    def url(i):
        return f"http://site{i % 13}.{'new' if i >= 1000 else 'com' if i % 3 else 'net'}/page" + (f"/{i}?id={i}&ref=a" if i % 10 < 7 else "")

    rows = [(i, url(i), None, None) for i in range(1200)]
    wanted = F.when(F.col("page_id") % 10 < 7, F.lit("block")).otherwise(F.lit("allow"))
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), [], F.when(F.col("page_id") < 1000, wanted)).filter("page_id >= 1000")
    assert found.filter(F.col("verdict") == wanted).count() > 190


def test_very_long_urls(spark):
    rows = [(i, "http://x.com/" + "aé/?b=1&" * 50_000 if i == 0 else f"http://x.{'com' if i % 2 else 'net'}/es/{i}", None, None) for i in range(50)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), URL_RULES).collect()
    assert len(found) == 50 and {r["rule"] for r in found} == {"com/", "net/es/"}


def test_one_label_none_or_no_rows(spark):
    df = spark.createDataFrame([(1, "http://x.org/", None, None), (1, "http://x.org/", None, None)], SCHEMA)
    assert [r["verdict"] for r in judge_urls(df, URL_RULES).collect()] == ["allow", "allow"]
    assert [r["verdict"] for r in judge_urls(df, [], F.lit("block")).collect()] == ["block", "block"]
    assert judge_urls(df.limit(0), URL_RULES).count() == 0


def test_entropy(spark):
    texts = ["", "aaaa", "ab", "http://x.org/a?b=c", "çé\\$.*"]
    expected = [-sum(n / len(t) * log2(n / len(t)) for n in Counter(t).values()) if t else 0.0 for t in texts]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(entropy(F.col("t"))).collect()
    assert all(abs(r[0] - e) < 1e-9 for r, e in zip(found, expected))

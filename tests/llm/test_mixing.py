from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retentia.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, domain string, lang string, source string, copies string, rest int"
LEVELS = ["domain", "lang", "source"]


def corpus(spark, sizes):
    """Documents of ten words each; sizes: how many for each path."""
    rows, n = [], 0
    for (domain, lang, source), count in sizes.items():
        for _ in range(count):
            rows.append((n, "w " * 10, domain, lang, source, "x", 1))
            n += 1
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokens_read(df):
    rows = df.groupBy("level_0", "level_1", "level_2").agg(F.sum(F.col("copies") * F.col("mix_tokens")).alias("n")).collect()
    return {(r[0], r[1], r[2]): r["n"] for r in rows}


def test_shortage_goes_to_siblings_before_ancestors(spark):
    sizes = {("web", "en", "a"): 400, ("web", "en", "b"): 10, ("web", "de", "a"): 100, ("books", "en", "c"): 490}
    read = tokens_read(mix_sources(corpus(spark, sizes), LEVELS, total_share=0.4, max_epochs=1))
    # 4,000 tokens: 2,000 each for web and books; 1,000 each for web's languages; b has 100, so a gets 900.
    assert read == {("web", "en", "a"): 900, ("web", "en", "b"): 100, ("web", "de", "a"): 1000, ("books", "en", "c"): 2000}


def test_shortage_of_a_whole_branch_goes_up(spark):
    sizes = {("web", "en", "a"): 20, ("web", "de", "b"): 30, ("books", "en", "c"): 950}
    read = tokens_read(mix_sources(corpus(spark, sizes), LEVELS, total_share=0.4, max_epochs=2))
    assert read == {("web", "en", "a"): 400, ("web", "de", "b"): 600, ("books", "en", "c"): 3000}


def test_excluded_documents_supply_nothing(spark):
    sizes = {("web", "en", "a"): 10, ("web", "en", "b"): 490, ("books", "en", "c"): 500}
    read = tokens_read(mix_sources(corpus(spark, sizes), LEVELS, {("web", "en", "b"): 0.0}, total_share=0.4, max_epochs=1))
    assert read == {("web", "en", "a"): 100, ("web", "en", "b"): 0, ("books", "en", "c"): 3900}


def test_weights_epochs_and_seed(spark):
    sizes = {("web", "en", "a"): 100, ("web", "en", "b"): 100, ("web", "fr", "c"): 100}
    weights = {("web", "en"): 3.0, ("web", "fr"): 1.0, ("web", "en", "b"): 0.0}
    docs = corpus(spark, sizes)
    mixed = mix_sources(docs, LEVELS, weights, total_share=2 / 3, max_epochs=4)
    assert tokens_read(mixed) == {("web", "en", "a"): 1500, ("web", "en", "b"): 0, ("web", "fr", "c"): 500}
    chosen = lambda seed: {r[0] for r in mix_sources(docs, LEVELS, weights, 2 / 3, 4, seed).filter("level_1 = 'fr' and copies > 0").select("doc_id").collect()}
    assert chosen(0) == chosen(0) != chosen(1)


def test_a_leaf_reads_the_prefix_of_its_seeded_order(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"), F.lit("a").alias("source"))
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5), F.lit(1).cast("long")), 1)
    rows = mix_sources(docs, ["source"], total_share=1.4, max_epochs=3, seed=5).orderBy(order).collect()
    budget = 0.4 * sum(r["mix_tokens"] for r in rows)
    before = 0
    for r in rows:  # everything once, and the second epoch's documents until the budget ends
        assert r["copies"] == 1 + (before < budget), r
        before += r["mix_tokens"]


def test_repeated_rows_are_chosen_together(spark):
    docs = corpus(spark, {("web", "en", "a"): 50})
    chosen = mix_sources(docs.unionAll(docs), LEVELS, total_share=0.5, max_epochs=1).groupBy("doc_id").agg(F.min("copies").alias("least"), F.max("copies").alias("most"))
    assert chosen.filter("least != most").isEmpty() and chosen.filter("most > 0").count() in (25, 26)


def test_input_columns_stay_as_they_are(spark):
    docs = corpus(spark, {("web", "en", "a"): 20}).withColumns({"epochs": F.lit("e"), "cut": F.col("doc_id")})
    rows = mix_sources(docs, LEVELS, total_share=0.5, max_epochs=1).collect()
    assert sum(r["copies"] for r in rows) == 10
    assert all((r["epochs"], r["rest"], r["cut"]) == ("e", 1, r["doc_id"]) for r in rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None, None), (2, "", "web", None, "a", None, None), (3, "x " * 100_000, "web", "en", None, None, None), (4, "a b", "web", "en", "a", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(df.drop("copies", "rest"), LEVELS, total_share=1.0, max_epochs=1)
    assert {r["doc_id"]: (r["mix_tokens"], r["copies"]) for r in mixed.collect()} == {1: (1, 1), 2: (1, 1), 3: (100_000, 1), 4: (2, 1)}
    assert mix_sources(df.limit(0), LEVELS).count() == 0
    assert mix_sources(df, LEVELS, total_share=1.0, max_epochs=1).filter("copies > 0").count() == 4
    with pytest.raises(Exception):
        mix_sources(df.drop("text"), LEVELS)

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.detect_language, corpus_pipeline.balance_sources])
def test_stages_keep_columns_named_like_their_results(spark, stage):
    names = ["score", "lang_pred", "epochs", "rest", "cut", "copies", "level_0", "mix_tokens", "input_0"]
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("some words of text").alias("text"), F.lit("en").alias("lang"), F.lit("s").alias("source"))
    docs = docs.select(*[F.concat(F.lit(n), "doc_id").alias(n) for n in names], "*")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)


def write_documents(spark, folder, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, note string")
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")


def test_all_stages_over_odd_documents(spark, scratch):
    # Made-up texts in two languages, with copies, near copies, nulls, repeated rows and one very long text.
    choose = random.Random(1)
    words = {"en": ["the", "of", "and", "house", "water", "think", "with"], "de": ["der", "und", "nicht", "Straße", "über", "schön", "ich"]}

    def text(lang, size):
        return " ".join(f"{choose.choice(words[lang])}{choose.choice('abcdefgh')}" for _ in range(size))

    clean = [(i, text(lang, 60), lang, "s", "n") for i in range(60) for lang in [("en", "de")[i % 2]]]
    copies = [(100 + i, clean[i][1].replace(" ", "  "), None, None, None) for i in range(10)]
    near = [(200, clean[20][1] + " thea", "en", "s", None)]
    rejected = [(300, None, "en", "s", None), (301, "", "en", None, None), (302, "12 34 -- !", "de", "s", None)]
    long = [(400, text("en", 150_000), "en", "long", None)]
    write_documents(spark, scratch, clean + clean[:5] + copies + near + rejected + long)

    kept = {}
    docs = corpus_pipeline.read_table(spark, scratch, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "note"]
        kept[name] = sorted(r[0] for r in docs.select("doc_id").collect())
    ids = lambda *groups: sorted(r[0] for rows in groups for r in rows)
    assert kept["language identification"] == ids(clean, clean[:5], copies, near, long)
    assert kept["exact deduplication"] == sorted({*ids(clean[10:], copies, near, long)})  # of copies the longest stays
    assert {*kept["exact deduplication"]} - {*kept["near-duplicate removal"]} <= {20, 200}
    assert {*kept["source mixing"]} <= {*kept["near-duplicate removal"]}

    pieces = defaultdict(int)
    for r in corpus_pipeline.run(spark, scratch).select("doc_id", "length", "doc_tokens").collect():
        pieces[r["doc_id"], r["doc_tokens"]] += r["length"]
    assert sorted(doc for doc, _ in pieces) == kept["source mixing"]
    assert all(length == tokens for (_, tokens), length in pieces.items())


def test_an_empty_table(spark, scratch):
    write_documents(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.llm import lm_scoring
from retentia.llm.language_id import FILTERS, WIDTHS, WINDOW_BYTES, ByteNetwork, draw_windows, identify_languages, predict
from retentia.llm.lm_scoring import PRIOR, score_texts
from retentia.llm.queries import in_fold

SCHEMA = "doc_id long, text string, lang string, score string"


def test_languages_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = in_fold(4, 2)
    found = identify_languages(docs, ~held_out).filter(held_out & F.col("lang").isNotNull())
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    given = [(i, " ".join(random.Random(i).choices(["the", "of", "and"] if i % 2 else ["der", "und", "für"], k=40)), "en" if i % 2 else "de", "s") for i in range(80)]
    given += [(100, None, "en", None), (101, "", "en", None), (102, "12 34 !", None, None), (103, "the of the", None, None), (104, "der und " * 60_000, None, None)]
    df = spark.createDataFrame(given, SCHEMA)
    found = {r["doc_id"]: r for r in identify_languages(df, F.lit(True)).collect()}
    assert [found[i]["lang_pred"] for i in range(100, 105)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify_languages(df, F.lit(False)).collect()} == {"und"}
    assert identify_languages(df.limit(0), F.lit(True)).count() == 0


def test_predictions_equal_a_plain_convolution():
    rng = np.random.default_rng(3)
    kinds = [sum(width > j for width in WIDTHS) * FILTERS for j in range(max(WIDTHS))]
    net = ByteNetwork(["a", "b", "c"], [rng.normal(size=(256, k)) for k in kinds], rng.normal(size=(kinds[0], 3)), rng.normal(size=3))
    texts = [rng.integers(0, 256, size, dtype=np.uint8).tobytes() for size in (0, 1, 255, 256, 257, 700)]
    found = predict(net, np.frombuffer(b"".join(texts) + b"\0", np.uint8), np.cumsum([0, *map(len, texts)]), at_once=2)
    for text, row in zip(texts, found):
        expected = np.zeros(3)
        for start in range(0, len(text), WINDOW_BYTES):
            part = text[start : start + WINDOW_BYTES]
            window = part.ljust(WINDOW_BYTES, b"\0")
            best = np.zeros(kinds[0])
            for column in range(kinds[0]):
                width = WIDTHS[column // FILTERS]
                weights = [net.tables[j][:, column - kinds[0] + kinds[j]] for j in range(width)]
                places = range(WINDOW_BYTES - max(WIDTHS) + 1)
                best[column] = max(0, *(sum(weights[j][window[p + j]] for j in range(width)) for p in places))
            powers = np.exp(best @ net.output + net.bias)
            expected += powers / powers.sum() * len(part) / len(text)
        assert np.allclose(row, expected)


def test_every_label_is_learned(spark):
    # Made-up labels; the first is far more frequent than the others.
    given = [(i, f"text {i}", f"l{max(0, i - 400)}", None) for i in range(700)]
    texts, languages = draw_windows(spark.createDataFrame(given, SCHEMA), sample_windows=100)
    assert set(languages) == {lang for _, _, lang, _ in given}
    assert len(texts) == len(languages) < 400


def slow_scores(rows, learned):
    cut = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    single, pairs = Counter(), Counter()
    for i, text, *_ in rows:
        if learned(i):
            tokens = cut(text)
            single.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    total, kinds = sum(single.values()), len(single)
    out = {}
    for i, text, *_ in rows:
        tokens, base, score = cut(text), 0.0, 0.0
        for before, token in zip([None, *tokens], tokens):
            root = (single[token] + 0.5) / (total + 0.5 * (kinds + 1))
            base += math.log10(root)
            score += math.log10((pairs[before, token] + PRIOR * root) / (single[before] + PRIOR))
        out[i] = (len(tokens), sum(single[t] > 0 for t in tokens), total, base, score)
    return out


@pytest.mark.parametrize("size", [8 << 20, 500])
def test_scores_match_counting_by_hand(spark, monkeypatch, size):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", size)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", size)
    rng = random.Random(7)
    words = ["the", "The", "of", "É", "x\u00a0y", "rare", *map(str, range(30))]
    rows = [(i, rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))), None, "s") for i in range(90)]
    rows += [(200, None, None, None), (201, "", None, None), (202, " \t", None, None), (203, "the of " * 2000, None, None), (204, "never seen", None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in score_texts(df, F.col("doc_id") % 4 != 0).collect()}
    expected = slow_scores(rows, lambda i: i % 4 != 0)
    assert found.keys() == expected.keys()
    for i, values in expected.items():
        assert tuple(found[i])[2:] == pytest.approx(values, rel=1e-9)


def test_scores_without_rows_or_training(spark):
    df = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0
    row = score_texts(df, F.lit(False)).first()
    assert row["train_tokens"] == 0 and row["n_known"] == 0 and row["base_score"] == pytest.approx(0)


def test_packed_numbers_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 5000, 200_000):
        keys = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        assert (lm_scoring.unpack_keys(lm_scoring.pack_keys(keys)) == keys).all()
        counts = rng.geometric(0.01, size)
        assert (lm_scoring.unpack_counts(lm_scoring.pack_counts(counts), size) == counts).all()


def test_only_ranges_with_keys_are_asked():
    keys = np.array([1, 2, 1 << 62, (1 << 64) - 1], np.uint64)
    parts, edges = lm_scoring.cut_ranges(keys, 1 << 20)
    assert parts.tolist() == [0, 1 << 18, (1 << 20) - 1] and edges.tolist() == [0, 2, 3, 4]
    assert lm_scoring.cut_ranges(keys, 1)[1].tolist() == [0, 4]

"""Mined phrases against counts over all word sequences."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from retentia.llm import collocations
from retentia.llm.collocations import mine_collocations


def brute_force(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        best = []
        for p, a in often.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    """Words drawn with very different frequencies, plus texts that are odd."""
    random = np.random.default_rng(3)
    words = ["the", "of", "New", "York", "city", "é", "ÉA", "x-y", "日本", "b", "cc", "ddd", *[f"w{i}" for i in range(40)]]
    weights = 1 / np.arange(1, len(words) + 1)
    ends = [" ", " ", " ", " ", "\t ", ". ", ",", "\n", "\r\n", "\x0b", "; "]
    rows = []
    for i in range(120):
        text = "".join(w + ends[e] for w, e in zip(random.choice(words, 60, p=weights / weights.sum()), random.integers(len(ends), size=60)))
        rows.append((["en", "fr", None, "und"][i % 4], text))
    rows += [("en", "New York city "), ("en", "")] * 40 + [("fr", None), ("fr", " \t"), ("fr", "..."), ("de", "one two"), ("en", "the of " * 3000)]
    return rows


@pytest.mark.parametrize("group_suffixes", [1_000_000, 400])
def test_equals_counts_of_all_phrases(spark, monkeypatch, group_suffixes):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group_suffixes)
    monkeypatch.setattr(collocations, "GROUP_PAIRS", group_suffixes)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, word string")
    for min_count, top in ((5, 2000), (12, 7)):
        found = mine_collocations(docs, min_count, top)
        assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, min_count, top)


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert mine_collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []

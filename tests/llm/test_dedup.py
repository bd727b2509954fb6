from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from retentia.llm import exact_dedup, simhash_dedup
from retentia.llm.components import connected_components
from retentia.llm.exact_dedup import build_directory, drop_exact_duplicates, exact_duplicates
from retentia.llm.simhash_dedup import drop_near_duplicates, simhash_groups

SCHEMA = "doc_id long, text string, key string, kept string, slot int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "k", None, i) for i, t in texts], SCHEMA)


def expected_copies(texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    out = {}
    for body, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            out[i] = (keep, len(members), i == keep, hashlib.sha256(body.encode()).hexdigest())
    return out


@pytest.mark.parametrize("bits, size", [(64, 1 << 20), (3, 200)])
def test_exact_copies_match_grouping_by_text(spark, bits, size):
    rng = random.Random(2)
    words = ["alpha", "béta", "γάμμα", "x", "\u00a0", "end."]
    texts = [(i, rng.choice([" ", "\n", "\t\x0b"]).join(rng.choices(words, k=rng.randint(1, 3)))) for i in range(200)]
    texts += [(200 + i, "many  copies of this" + " " * (i % 3)) for i in range(150)]
    texts += [(400, None), (401, ""), (402, " \r\n"), (403, "long " * 50_000)]
    found = exact_duplicates(frame(spark, texts).repartition(4), bucket_bytes=size, address_bits=bits).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected_copies(texts)
    assert len(found) == len(texts)


def test_exact_filter_keeps_columns_and_empty_table(spark):
    df = frame(spark, [(1, "a b"), (2, "a  b"), (3, "c")])
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]
    assert exact_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_filters_decide_for_each_row(spark, drop):
    copy, other, third = "one text in two places", "quite another text that stands alone", "the third text is here twice"
    texts = [(1, copy), (2, copy), (2, other), (3, third), (3, third), (4, None), (4, None)]
    kept = drop(frame(spark, texts).repartition(3)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(1, copy), (2, other), (3, third), (4, "")]


def test_directory_splits_only_full_buckets():
    slots = build_directory({0: 5, 1: 5, 2: 1, 3: 1, 7: 2}, depth=3, capacity=6)
    assert slots == [0, 1, 2, 2, 3, 3, 3, 3]


def test_long_texts_leave_the_directory_small(spark, monkeypatch):
    depths = []
    monkeypatch.setattr(exact_dedup, "build_directory", lambda sizes, depth, capacity: depths.append(depth) or build_directory(sizes, depth, capacity))
    texts = [(i, f"short text {i % 90}") for i in range(100)]
    texts += [(200, "long" * 5000), (201, "long " * 5000), (202, "other" * 9000)]  # each over a bucket
    texts += [(300 + i, f"copy{i % 5}" * 100) for i in range(75)]  # groups of copies just under one
    found = exact_duplicates(frame(spark, texts).repartition(3), bucket_bytes=8000).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected_copies(texts) and len(found) == len(texts)
    assert depths == [1]


def slow_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def expected_groups(prints):
    parent = {i: i for i in prints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 3:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("tile_rows", [1 << 15, 3])
def test_near_copies_match_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash_dedup.near_links, "__defaults__", (3, tile_rows))
    rng = random.Random(3)
    base = [f"W{rng.randrange(500)}É" for _ in range(300)]
    texts = []
    for i in range(120):
        words = list(base) if i % 3 else [f"w{rng.randrange(900)}" for _ in range(rng.randint(0, 40))]
        for _ in range(i % 4 if words else 0):
            words[rng.randrange(len(words))] = f"n{rng.randrange(9999)}"
        texts.append((i, " ".join(words)))
    texts += [(200, None), (201, ""), (202, "one"), (203, "ONE"), (204, "two words"), (205, "\u00a0 x y z")]
    prints = {i: slow_simhash(t) for i, t in texts}
    found = simhash_groups(frame(spark, texts).repartition(3)).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == expected_groups(prints)


def test_links_at_every_distance(spark):
    rng = random.Random(4)
    start = [rng.getrandbits(64) for _ in range(40)]
    prints = set(start)
    for p in start:
        for bits in range(1, 6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    expected = expected_groups(dict(zip(signed, signed)))
    assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, 1001 + i) for i in range(200)]
    found = connected_components(spark.createDataFrame(chain + hub + [(5, 5)], "x long, y long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1201)}}


def test_near_filter_and_empty_table(spark):
    df = frame(spark, [(1, "same words here"), (2, "Same  words here"), (3, "something else altogether now")])
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
    assert simhash_groups(df.limit(0)).count() == 0

"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits have at least five of their
eight bytes in common, position by position.  The inverted index therefore
lists fingerprints under bytes and positions.  A list for one byte would hold
1/256 of the corpus, so a posting is keyed by three positional bytes: the
positions are dealt into two halves of four, and of any five common positions
three lie in one half, which leaves eight keys per fingerprint.  Within a
posting the shared positional bytes of a pair are tallied, pairs below the
guaranteed five are discarded, and the rest are verified bit by bit.

Only links that join something new are written: a posting of any size adds
fewer links than it has members, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.components import connected_components
from retentia.llm.repeats import row_key, rows_that_stay
from retentia.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
TILE_ROWS = 1 << 15
CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text: a bit is set if over half the shingles have it."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    counts, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(islice(hashes, CHUNK), np.dtype("<u8"))):
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for each row; a text without words, or null, has fingerprint zero."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [simhash(t.as_py() or b"", shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_task, f"doc_id {id_type}, fp long")


def posting_masks() -> list[int]:
    """Bit masks of the three-byte keys, as signed 64-bit numbers."""
    masks = []
    for half in (range(4), range(4, 8)):
        for positions in combinations(half, 3):
            mask = sum(0xFF << (8 * p) for p in positions)
            masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def link_posting(fps: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join each component of one posting, fewer than it has members.

    Every fingerprint reached is compared with those not yet reached, so a
    large group of near copies shrinks with each comparison.
    """
    links, rest = [], np.arange(len(fps))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            node = reached.pop()
            differing = fps[rest] ^ fps[node]
            matches = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = matches >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            links += [(node, other) for other in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one long column fp without repeats.  A posting with more
    than ``tile_rows`` members is cut into tiles, and each pair of tiles is
    a task's share, so that no posting has to fit into one task.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("three-byte keys guarantee a common key up to 3 differing bits")
    keys = [F.struct(F.lit(i).alias("slot"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(posting_masks())]
    postings = distinct.select("fp", F.inline(F.array(*keys)))
    crowded = postings.groupBy("slot", "part").count().filter(F.col("count") > tile_rows)
    crowded = stored(crowded, "simhash-crowded")
    if crowded.isEmpty():
        tiled = postings.withColumns({"low": F.lit(0), "high": F.lit(0)})
    else:
        tiles = F.coalesce(F.ceil(F.col("count") / tile_rows), F.lit(1)).cast("int")
        own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
        tiled = postings.join(crowded, ["slot", "part"], "left").withColumn("tiles", tiles).withColumn("own", own)
        tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        tiled = tiled.select("fp", "slot", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 5
        for batch, last in _with_last(batches):
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            fps, key = rows[0].view(np.uint64), rows[1:]
            changes = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in key])) + 1
            edges = np.concatenate([[0], changes, [len(fps)]])
            whole = len(edges) - 1 if last else len(edges) - 2  # the last posting may go on in the next batch
            starts, ends = edges[:whole], edges[1 : whole + 1]
            pairs = []
            for i in np.flatnonzero(ends - starts > 1):
                members = fps[starts[i] : ends[i]]
                pairs += [(members[x], members[y]) for x, y in link_posting(members, max_bits)]
            held = [r[edges[whole] :] for r in rows]
            found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    key = ["slot", "part", "low", "high"]
    tiled = tiled.select("fp", *[F.col(c).cast("long") for c in key]).repartition(*key).sortWithinPartitions(*key)
    return tiled.mapInArrow(per_task, "a long, b long")


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Each item with whether it is the last one."""
    items = iter(items)
    try:
        held = next(items)
    except StopIteration:
        return
    for item in items:
        yield held, False
        held = item
    yield held, True


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Needs ``doc_id`` (comparable, not null) and ``text``; other columns are
    ignored.  Texts are lower-cased (A-Z), cut into words at ASCII white space
    and into shingles of ``shingle_words`` words; fingerprints within
    ``max_bits`` bits are linked and groups are the connected components.
    Returns doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id reachable).  Texts without words, null ones included, all have
    fingerprint zero and so form one group.  An empty table gives an empty
    result.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    first = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    reached = connected_components(near_links(first.select("fp"), max_bits))
    grouped = first.join(reached.withColumnRenamed("node", "fp"), "fp", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fp"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(lowest, "component").select("fp", "component_id"), "simhash-groups")
    return marked.join(groups, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row, of the smallest doc_id, of each near-duplicate group."""
    groups = simhash_groups(docs.select(row_key().alias("doc_id"), "text"), **options)
    return rows_that_stay(docs, groups.select(F.col("doc_id").alias("key"), (F.col("doc_id") == F.col("component_id")).alias("stays")))

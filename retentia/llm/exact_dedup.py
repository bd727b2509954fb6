"""Exact deduplication with an extendible-hash index.

Texts are addressed by a 64-bit hash of their normalised form.  The index is a
directory over the leading bits of the address: a bucket that would hold more
text than one task should read is split, and the directory doubles whenever
its depth no longer tells two halves apart.  An address that is large by itself
(a very long text, or thousands of copies of one) cannot be split by bits and
gets pages of its own instead, as many as its rows and size call for.  Each owner task reads one bucket or page
in address order, chains the texts that share an address and compares their
bytes.  Only the narrow index entries it writes are used afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.llm.repeats import row_key, rows_that_stay
from retentia.llm.storage import WHITE_SPACE, stored

BUCKET_BYTES = 8 << 20
#: Over larger corpora buckets grow instead, and their owners sort on disk.
MOST_BUCKETS = 1 << 15
#: How often the directory may double beyond two slots for each bucket.
MOST_DOUBLINGS = 3


def normalised(text: str) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def build_directory(sizes: dict[int, int], depth: int, capacity: int) -> list[int]:
    """The bucket number of each of the ``2 ** depth`` directory slots.

    ``sizes`` holds the bytes under each slot that has any.  Starting from one
    bucket for everything, a bucket over ``capacity`` is split in two by its
    next bit until it fits or its slots are single.
    """
    slots = [0] * (1 << depth)
    total = [0] * (1 << depth)
    for slot, size in sizes.items():
        total[slot] = size
    before = [0]
    for size in total:
        before.append(before[-1] + size)
    bucket, open_ranges = 0, [(0, 1 << depth)]
    while open_ranges:
        start, end = open_ranges.pop()
        if before[end] - before[start] > capacity and end - start > 1:
            middle = (start + end) // 2
            open_ranges += [(middle, end), (start, middle)]
            continue
        slots[start:end] = [bucket] * (end - start)
        bucket += 1
    return slots


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of one owner's rows, which arrive in address order.

    The chain of an address holds each different text once; a row joins the
    text whose bytes equal its own.  Only one chain is in memory at a time.
    """
    address, chain = None, []
    for batch in batches:
        digests = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("body").cast(pa.binary())):
            body = text.as_py()
            if key != address:
                address, chain = key, []
            digest = next((known for other, known in chain if other == body), None)
            if digest is None:
                digest = hashlib.sha256(body).hexdigest()
                chain.append((body, digest))
            digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("chars"), pa.array(digests, pa.string())],
            names=["doc_id", "chars", "text_sha256"],
        )


def index_documents(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, address_bits: int = 64) -> DataFrame:
    """One index entry (doc_id, chars, text_sha256) per row of ``docs``.

    ``address_bits`` below 64 makes different texts share addresses, which
    only lengthens the chains.
    """
    spark = docs.sparkSession
    body = normalised("text")
    address = F.shiftleft(F.shiftrightunsigned(F.xxhash64(body), 64 - address_bits), 64 - address_bits)
    addresses = stored(docs.select(address.alias("key"), F.octet_length(body).cast("long").alias("size")), "dedup-addresses")

    total = addresses.agg(F.sum("size")).first()[0] or 0
    bucket_bytes = max(bucket_bytes, total // MOST_BUCKETS)

    # Addresses over half a bucket: at most twice MOST_BUCKETS of them.
    large = addresses.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    large = large.filter(F.col("size") > bucket_bytes / 2).collect()
    rest = addresses
    if large:
        rest = addresses.join(F.broadcast(spark.createDataFrame([(r["key"],) for r in large], "key long")), "key", "left_anti")
    total -= sum(r["size"] for r in large)
    # The others are small, so with a few slots for each bucket none holds much more than a bucket.
    depth = max(1, math.ceil(math.log2(max(1, total / bucket_bytes))) + 1)
    deepest = min(address_bits, depth + MOST_DOUBLINGS)
    while True:
        slot = F.shiftrightunsigned("key", 64 - depth)
        sizes = {r["slot"]: r["size"] for r in rest.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).collect()}
        if depth >= deepest or max(sizes.values(), default=0) <= bucket_bytes:
            break
        depth += 1  # the directory doubles
    slots = build_directory(sizes, depth, bucket_bytes)
    owners = max(slots) + 1

    # The directory has a few slots for each bucket and a row for each large address.
    directory = spark.createDataFrame(list(enumerate(slots)), "slot long, bucket int")
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"), body.alias("body"))
    rows = rows.withColumn("key", F.shiftleft(F.shiftrightunsigned(F.xxhash64("body"), 64 - address_bits), 64 - address_bits))
    rows = rows.withColumn("slot", F.shiftrightunsigned("key", 64 - depth))
    rows = rows.join(F.broadcast(directory), "slot")
    owner = F.col("bucket")
    if large:
        pages = []
        for r in large:
            count = min(r["n"], math.ceil(r["size"] / bucket_bytes))
            pages.append((r["key"], owners, count))
            owners += count
        rows = rows.join(F.broadcast(spark.createDataFrame(pages, "key long, first_page int, pages int")), "key", "left")
        owner = F.coalesce(F.col("first_page") + F.pmod(F.xxhash64("doc_id"), F.col("pages")).cast("int"), owner)
    routed = rows.select("doc_id", "chars", "key", "body", owner.alias("owner")).repartitionById(owners, F.col("owner"))
    entries = routed.sortWithinPartitions("key").drop("owner").mapInArrow(
        chain_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, chars long, text_sha256 string"
    )
    return stored(entries, "dedup-index")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, address_bits: int = 64) -> DataFrame:
    """Which row of each group of equal texts stays.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Texts are equal
    when they are identical after deleting ASCII white space; null equals
    empty.  Of equal texts the longest original stays, then the smallest
    doc_id.  Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  Rows that repeat both a doc_id and its text share one
    decision.  An empty table gives an empty result.
    """
    entries = index_documents(docs, bucket_bytes, address_bits)
    groups = entries.groupBy("text_sha256").agg(
        F.min_by("doc_id", F.struct(-F.col("chars"), F.col("doc_id"))).alias("keep"),
        F.count("*").alias("n"),
    )
    groups = stored(groups.filter("n > 1"), "dedup-groups")
    joined = entries.join(groups, "text_sha256", "left")
    keep = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where rows repeat a doc_id."""
    found = exact_duplicates(docs.select(row_key().alias("doc_id"), "text"), **options).filter("group_size > 1")
    return rows_that_stay(docs, found.select(F.col("doc_id").alias("key"), F.col("kept").alias("stays")))

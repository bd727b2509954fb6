"""Exact top-k inner-product search by term-at-a-time accumulation.

A vector is read as a document whose terms are its dimensions and whose term
weights are its quantised components.  A block of candidates is an inverted
index: for each term, the rows that have it and their weights.  A query goes
through its own terms; each scatters its weighted postings into a dense array
of scores for the block.  The best k of a block are selected by partition and
merged across blocks.

Queries and candidates are both dealt into blocks, and every pair of blocks is
one group, so memory depends on neither number.
"""

from __future__ import annotations

import math
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 32768
LARGEST = (1 << 63) - 1


def select_top(scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores, earlier rows first among equals, in no set order."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


class Posting:
    """The rows that have a term, and its whole-number weight in each."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray):
        self.rows, self.largest = rows, float(np.abs(weights).max(initial=0))
        self.weights = weights.astype(np.int64) if self.largest < LARGEST else np.array([int(w) for w in weights], object)


def score_rows(vector: np.ndarray, postings: list[Posting], rows: int) -> np.ndarray:
    """Exact scores of a block's rows; one outside a long counts as the nearest long."""
    terms = np.flatnonzero(vector[: len(postings)])
    fits = sum(abs(float(vector[term])) * postings[term].largest for term in terms) < LARGEST / 2
    scores = np.zeros(rows, np.int64 if fits else object)  # objects: whole numbers of any size
    for term in terms:
        posting = postings[term]
        # A term has one posting for each row at most.
        scores[posting.rows] += int(vector[term]) * (posting.weights if fits else posting.weights.astype(object))
    return scores if fits else np.minimum(np.maximum(scores, -LARGEST - 1), LARGEST).astype(np.int64)


def search_block(queries: tuple[np.ndarray, list], rows: tuple[np.ndarray, list], k: int) -> tuple[list, list, list]:
    """(query id, row id, score) of each query's k best rows of one block, itself left out.

    Both sides are (ids, vectors of whole numbers); ids ascend.  Where an id
    is repeated, its best score counts.
    """
    ids, vectors = rows
    terms = np.concatenate([np.arange(len(v)) for v in vectors])
    owners = np.repeat(np.arange(len(ids)), [len(v) for v in vectors])
    weights = np.concatenate(vectors)
    there = weights != 0
    order = np.flatnonzero(there)[np.argsort(terms[there], kind="stable")]
    bounds = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))
    postings = [Posting(owners[order[a:b]], weights[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]
    distinct, firsts = np.unique(ids, return_index=True)
    found: tuple[list, list, list] = ([], [], [])
    for query, same in groupby(zip(*queries), key=itemgetter(0)):
        highest = None
        for _, vector in same:
            scores = np.maximum.reduceat(score_rows(vector, postings, len(ids)), firsts)
            highest = scores if highest is None else np.maximum(highest, scores)
        others = np.flatnonzero(distinct != query)
        best = others[select_top(highest[others], k)]
        found[0].extend([query] * len(best))
        found[1].extend(distinct[best])
        found[2].extend(highest[best])
    return found


def top_k_search(vectors: DataFrame, is_query: Column, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The k rows with the highest inner product for each query row.

    Needs ``vec_id`` (long, not null) and ``embedding`` (an array of numbers);
    other columns are ignored.  Queries are the rows where ``is_query`` holds,
    candidates all rows with another vec_id.  A component x counts as
    floor(scale * x), however large; a score that doesn't fit a long counts as the
    nearest long.  Vectors that are null or hold a null or non-finite
    component take no part; of two vectors of different length the shorter
    counts as padded with zeros.  Rows that repeat a vec_id count as one, with
    the best score of any of them.  Ties go to the smaller vec_id.  Returns
    query_id, rank (from 1), vec_id, score.  An empty table gives an empty
    result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")))
    usable = vectors.filter(F.col("embedding").isNotNull() & finite)
    rows = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("terms"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    counts = usable.agg(F.count("*").alias("n"), F.count_if(is_query).alias("q")).first()
    blocks, parts = math.ceil(counts["n"] / BLOCK_ROWS) or 1, math.ceil(counts["q"] / QUERY_ROWS) or 1

    def spread(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Rows in a block of their own, once for each block of the other side."""
        return df.select(
            "vec_id",
            "terms",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
        )

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        sides = []
        for table in (asked.sort_by("vec_id"), given.sort_by("vec_id")):
            sides.append((table["vec_id"].to_numpy(), [np.floor(np.array(v.values, float) * scale) for v in table["terms"]]))
        found = search_block(*sides, k) if asked.num_rows and given.num_rows else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    asked = spread(rows.filter("asks"), "part", parts, "block", blocks).groupBy("block", "part")
    given = spread(rows, "block", blocks, "part", parts).groupBy("block", "part")
    best = asked.cogroup(given).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

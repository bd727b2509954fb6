"""Groups of nearly equal vectors, from tiled comparisons that stop early.

All vectors are turned so that their leading dimensions carry most of their
length (the principal axes of a sample).  Two tiles of vectors are then compared
a few dimensions at a time.  What the dimensions still to come can add to a
pair's cosine is at most the product of the two remaining lengths, so a tile
loses every row and column that can't reach the threshold any more, and most
tiles are done after a fraction of their dimensions.  The axes only decide how
early that happens; pairs that are left are judged by their plain cosine.

Equal vectors are compared as one, and a comparison returns a count of links and
a link to one representative for each vector, never the pairs themselves, so a
large group of copies or near copies costs no more rows than any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.components import connected_components
from retentia.llm.storage import stored

THRESHOLD = 0.95
TILE = 1024
#: Rows of a block, and components that a block may hold at most.
BLOCK_ROWS, BLOCK_VALUES = 16384, 1 << 23
#: Vectors that the principal axes are fitted on, and components that they may have together.
SAMPLE_ROWS, SAMPLE_VALUES = 8192, 1 << 22
#: Far above the rounding error of a cosine, far below any difference that matters.
SLACK = 1e-9


def unit_rows(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The vectors of a list column with length one, short ones padded with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(lengths), dimensions))
    starts = np.cumsum(lengths) - lengths
    rows[np.repeat(np.arange(len(lengths)), lengths), np.arange(lengths.sum()) - np.repeat(starts, lengths)] = pc.list_flatten(column).to_numpy()
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])  # no square overflows
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def principal_axes(rows: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those that carry most of the rows' length first."""
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


class Side:
    """Vectors with their turned copies and the lengths left after each step of dimensions."""

    def __init__(self, rows: np.ndarray, axes: np.ndarray, step: int):
        self.rows, self.step = rows, step
        self.turned = rows @ axes
        squares = np.add.reduceat(self.turned**2, np.arange(0, axes.shape[1], step), axis=1)
        self.left = np.sqrt(np.maximum(squares[:, ::-1].cumsum(axis=1)[:, ::-1] - squares, 0))


def similar(a: Side, b: Side, rows: np.ndarray, columns: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and columns of a tile that have a pair at or over the threshold, and which pairs are."""
    products = np.zeros((len(rows), len(columns)))
    for i in range(a.left.shape[1]):
        part = slice(i * a.step, (i + 1) * a.step)
        products += a.turned[rows, part] @ b.turned[columns, part].T
        alive = products + np.outer(a.left[rows, i], b.left[columns, i]) >= threshold - SLACK
        keep = alive.any(axis=1), alive.any(axis=0)
        rows, columns, products = rows[keep[0]], columns[keep[1]], products[np.ix_(*keep)]
        if not len(rows):
            break
    return rows, columns, a.rows[rows] @ b.rows[columns].T >= threshold


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked positions; ``group`` names each position's smallest known member."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        if (low == high).all():
            return
        np.minimum.at(group, high, low)
        while (group[group] != group).any():
            group[:] = group[group]


def compare_block(table: pa.Table, axes: np.ndarray, threshold: float, step: int) -> pa.Table:
    """Links between the rows marked ``own`` and the others, or among the own ones if there are no others."""
    table = table.sort_by([("own", "descending"), ("node", "ascending")]) if table.num_rows else table
    own, copies = table["own"].to_numpy().sum(), table["copies"].to_numpy().astype(float)
    side = Side(unit_rows(table["embedding"], len(axes)), axes, step)
    alone = own == table.num_rows
    links, group = np.zeros(table.num_rows), np.arange(table.num_rows)
    for top in range(0, own, TILE):
        for left in range(top if alone else own, table.num_rows, TILE):
            rows, columns = np.arange(top, min(top + TILE, own)), np.arange(left, min(left + TILE, table.num_rows))
            rows, columns, found = similar(side, side, rows, columns, threshold)
            if left == top:
                found &= rows[:, None] < columns
            links[rows] += found @ copies[columns]
            links[columns] += copies[rows] @ found
            join_groups(group, *(side[at] for side, at in zip((rows, columns), np.nonzero(found))))
    linked = np.flatnonzero(links)
    nodes = table["node"].combine_chunks()
    return pa.table({"node": nodes.take(pa.array(linked)), "near": nodes.take(pa.array(group[linked])), "links": pa.array(links[linked], pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """How many vectors each vector resembles, and the group it belongs to.

    Needs ``vec_id`` (long, not null) and ``embedding`` (an array of numbers);
    other columns are ignored.  Two vectors are linked if their cosine reaches
    ``threshold`` (over 0); of two vectors of different length the shorter counts as
    padded with zeros.  Vectors that are null, empty or zero or hold a null or
    non-finite component link with nothing.  Each row is a vector of its own, also
    where rows repeat a vec_id.  Returns vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id reachable by links) and kept (whether
    that is its own).  An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding", F.when(usable, F.sha2(F.col("embedding").cast("string"), 256)).alias("digest"))
    distinct = rows.filter("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    # The smallest vec_id comes first, so that it names a group of nodes.
    node = F.struct("vec_id", F.unhex("digest").alias("digest")).alias("node")
    distinct = stored(distinct.select(node, "copies", F.col("embedding").cast("array<double>").alias("embedding")), "distinct-vectors")
    size = distinct.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("dimensions")).first()
    dimensions = size["dimensions"] or 1
    blocks = math.ceil(size["rows"] / max(1, min(BLOCK_ROWS, BLOCK_VALUES // dimensions))) or 1
    sample = distinct.orderBy("node.digest").limit(max(1, min(SAMPLE_ROWS, SAMPLE_VALUES // dimensions))).select("embedding").toArrow()
    axes = principal_axes(unit_rows(sample["embedding"], dimensions))
    step = math.ceil(dimensions / 8)

    # Every pair of blocks meets once; a block meets itself as own rows alone.
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    dealt = distinct.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), (F.col("block") <= F.col("other")).alias("own"), "node", "copies", "embedding")
    schema = "node struct<vec_id: long, digest: binary>, near struct<vec_id: long, digest: binary>, links long"
    found = dealt.groupBy("a", "b").applyInArrow(lambda table: compare_block(table, axes, threshold, step), schema)
    found = stored(found, "vector-links")

    components = connected_components(found.select("node", "near"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = distinct.select("node", "copies").join(links, "node", "left").join(components, "node", "left")
    groups = groups.select(
        F.hex("node.digest").alias("digest"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component.vec_id", "node.vec_id").alias("component_id"),
    )
    named = rows.select("vec_id", F.upper("digest").alias("digest")).join(groups, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

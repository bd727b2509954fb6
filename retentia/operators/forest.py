"""A random forest grown over all rows at once, one level of all its trees at a time.

Trees need only know how many rows of each label lie on either side of a
possible split.  So every row is coded once as one number (its bin in each
feature, and its label), equal rows are counted, and for each level Spark's
tasks count their rows by node, feature and bin, and Spark adds the counts up
per tree and picks the splits.  What reaches the driver is the splits, whose
number depends on the size of the forest alone.

Every row takes part in every tree, as often as a bootstrap sample draws it.
The result is a forest of Spark ML, put together in the form in which Spark
saves them.  A single decision tree is grown in the same way, from every row
once and with every feature tried at each node.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import DecisionTreeClassificationModel, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.operators.saved_models import description, write_description
from retentia.session import shared_scratch

#: Rows counted at once in a task.
BLOCK = 1 << 16
CODE_BITS = 63
#: The bit of a code that is never set.
NO_BIT = 63
#: Flags that are counted together, by all their combinations.
TOGETHER = 7
#: Steps down a tree that are taken by all rows of a block at once, node by node.
SHARED_STEPS = 5
#: Poisson(1) draws, each as often as is likely: much faster to look up than to draw.
ONCE = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(1 << 16) + 0.5) / (1 << 16))
SPLITS = "tree int, node int, feature int, cut int, gain double, counts array<double>, left array<double>"
NODES = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,"
    " gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True)
class ForestShape:
    trees: int = 100
    depth: int = 8
    rows_per_node: int = 10
    bins: int = 32
    seed: int = 42
    single: bool = False  # one tree that sees every row once and tries every feature


@dataclass
class Level:
    """The nodes of one tree that may be split next, and where their counts stand.

    Nodes are numbered from the root, 0; those below ``i`` are ``2 * i + 1`` and ``2 * i + 2``.
    """

    feature: np.ndarray  # of each node split so far
    cut: np.ndarray  # the last bin that goes left
    nodes: np.ndarray
    tried: np.ndarray  # features that each of the nodes may be split by
    start: np.ndarray  # where the counts of each of them begin
    size: int


def bin_edges(rows: DataFrame, numbers: Sequence[str], flags: int, bins: int) -> list[list[float]]:
    """The thresholds between the bins of each feature; numbers are cut into about equally full bins."""
    found = rows.approxQuantile(list(numbers), [i / bins for i in range(1, bins)], 0.001)
    return [sorted(set(edges)) for edges in found] + [[0.5]] * flags


def coded_rows(rows: DataFrame, numbers: Sequence[str], edges: list[list[float]]) -> tuple[DataFrame, list[int]]:
    """Different rows as (code, n), and how many bits each feature has in the code, after the label's one."""
    bits = [len(e).bit_length() for e in edges]
    if 1 + sum(bits) > CODE_BITS:
        raise ValueError(f"rows of {sum(bits)} bits don't fit a code of {CODE_BITS}")
    steps = [np.array(e) for e in edges[: len(numbers)]]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, flags, *values = (column.to_numpy() for column in batch.columns)
            codes, at = label.astype(np.int64), 1
            for column, thresholds, width in zip(values, steps, bits):
                codes |= np.searchsorted(thresholds, column) << at
                at += width
            yield pa.RecordBatch.from_arrays([pa.array(codes | flags << at)], ["code"])

    coded = rows.select("label", "flags", *numbers).mapInArrow(code, "code bigint")
    return coded.groupBy("code").agg(F.count(F.lit(1)).alias("n")), bits


def next_level(shape: ForestShape, tree: int, feature: np.ndarray, cut: np.ndarray, nodes: list[int], widths: np.ndarray) -> Level:
    """Choose the features, a square root of them, that may split each node."""
    few = len(widths) if shape.single else int(np.ceil(np.sqrt(len(widths))))
    draws = np.random.default_rng([shape.seed, tree, nodes[0]]).random((len(nodes), len(widths)))
    tried = draws.argsort(1)[:, :few]
    ends = np.cumsum(widths[tried].ravel())
    start = np.concatenate([[0], ends[:-1]]).reshape(tried.shape)
    return Level(feature, cut, np.array(nodes, dtype=np.int64), tried, start, int(ends[-1]))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK:
            yield tuple(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
            held, rows = [], 0
    if rows:
        yield tuple(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))


def drawn_rows(n: np.ndarray, seed: list[int]) -> np.ndarray:
    """How often a bootstrap sample draws rows that occur ``n`` times each."""
    random = np.random.default_rng(seed)
    drawn = ONCE[random.integers(0, len(ONCE), len(n), dtype=np.uint16)]
    repeated = np.flatnonzero(n > 1)
    drawn[repeated] = random.poisson(n[repeated])
    return drawn


class Counter:
    """Counts the drawn rows of a task by node of a level, tried feature, bin and label.

    Rows come in blocks: their codes, and ``cells`` with a line for each feature that
    has twice the bin of each row plus its label.
    """

    def __init__(self, level: Level, depth: int, bits: list[int]):
        self.level, self.depth = level, depth
        self.last = (2 * level.cut + 1).astype(np.uint8)
        first = 2**depth - 1
        self.place = np.full(2**depth, -1)
        self.place[level.nodes - first] = np.arange(len(level.nodes))
        self.counts = np.zeros(level.size)
        # Flags are read from the codes, and those tried at a node are counted by all their combinations at once.
        self.is_flag = np.array(bits) == 1
        bit = np.where(self.is_flag, np.cumsum([1, *bits[:-1]]), NO_BIT)[level.tried].T
        self.flags = [bit[i : i + TOGETHER] for i in range(0, len(bit), TOGETHER)]
        self.combinations = [np.zeros(len(level.nodes) << (len(bit) + 1)) for bit in self.flags]
        # Where the counts of the other features begin for each node, or -1.
        others = [f for f in np.unique(level.tried) if not self.is_flag[f]]
        self.others = {f: np.where(level.tried == f, level.start, -1).max(1) for f in others}

    def positions(self, cells: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The node of the level that each ``row`` comes to, counted from the left."""
        feature, last = self.level.feature, self.last
        at = np.zeros(cells.shape[1], dtype=np.uint8)
        for step in range(min(self.depth, SHARED_STEPS)):
            right = np.zeros(len(at), dtype=bool)
            for i in range(2**step):
                node = 2**step - 1 + i
                right |= (at == i) & (cells[feature[node]] > last[node])
            at = 2 * at + right
        at = at[row].astype(np.int64)
        flat, line = cells.ravel(), feature * cells.shape[1]
        for step in range(SHARED_STEPS, self.depth):
            node = at + (2**step - 1)
            at = 2 * at + (flat[line[node] + row] > last[node])
        return at

    def add(self, code: np.ndarray, cells: np.ndarray, drawn: np.ndarray) -> None:
        row = np.flatnonzero(drawn)
        at = self.place[self.positions(cells, row)]
        growing = at >= 0
        if not growing.all():
            at, row = at[growing], row[growing]
        code, weights = code[row], drawn[row].astype(np.float64)
        label = code & 1
        for flags, counts in zip(self.flags, self.combinations):
            cell = at << (len(flags) + 1) | label
            for i, bit in enumerate(flags, 1):
                cell |= (code >> bit[at] & 1) << i
            counts += np.bincount(cell, weights, len(counts))
        for feature, start in self.others.items():
            begin = start[at]
            some = np.flatnonzero(begin >= 0)
            self.counts += np.bincount(begin[some] + cells[feature][row[some]], weights[some], self.level.size)

    def total(self) -> np.ndarray:
        tried = 0
        for flags, counts in zip(self.flags, self.combinations):
            cell = np.arange(len(counts) // len(self.level.nodes))
            value = 2 * (cell[:, None] >> np.arange(1, len(flags) + 1) & 1) + (cell[:, None] & 1)
            adds = (value[..., None] == np.arange(4)).reshape(len(cell), -1).astype(np.float64)
            sums = (counts.reshape(-1, len(cell)) @ adds).reshape(len(self.level.nodes), len(flags), 4)
            here = slice(tried, tried + len(flags))
            at = np.nonzero(self.is_flag[self.level.tried[:, here]])
            self.counts[self.level.start[:, here][at][:, None] + np.arange(4)] = sums[at]
            tried += len(flags)
        return self.counts


def level_counter(levels: dict[int, Level], depth: int, bits: list[int], shape: ForestShape) -> Callable:
    """What each task does for a level: one row of counts for each tree."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {tree: Counter(level, depth, bits) for tree, level in levels.items()}
        part = TaskContext.get().partitionId()
        for number, (code, n) in enumerate(blocks(batches)):
            cells, rest = np.empty((len(bits), len(code)), dtype=np.uint8), code >> 1
            for line, width in zip(cells, bits):
                line[:] = 2 * (rest & ((1 << width) - 1)) + (code & 1)
                rest = rest >> width
            for tree, counter in counters.items():
                # The same draws at every level, so that a tree keeps its sample.
                counter.add(code, cells, n if shape.single else drawn_rows(n, [shape.seed, tree, part, number]))
        totals = [counter.total().astype(np.int64).tobytes() for counter in counters.values()]
        yield pa.RecordBatch.from_pydict({"tree": pa.array(list(counters), pa.int32()), "counts": pa.array(totals, pa.binary())})

    return count


def gini(counts: np.ndarray) -> np.ndarray:
    total = np.maximum(counts.sum(-1), 1)
    return 1 - ((counts / total[..., None]) ** 2).sum(-1)


def split_chooser(levels: dict[int, Level], widths: np.ndarray, rows_per_node: int) -> Callable:
    """Adds up a tree's counts and finds the split of each node that lowers its impurity most, if any does."""

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree = int(parts["tree"].iloc[0])
        level = levels[tree]
        counts = sum(np.frombuffer(part, dtype=np.int64) for part in parts["counts"])
        gains, cuts = np.zeros(level.tried.shape), np.zeros(level.tried.shape, dtype=np.int64)
        lefts, totals = np.zeros((*level.tried.shape, 2)), np.zeros((len(level.nodes), 2))
        for width in np.unique(widths[level.tried]):
            at = np.nonzero(widths[level.tried] == width)
            left = counts[level.start[at][:, None] + np.arange(width)].reshape(len(at[0]), -1, 2).cumsum(1)
            left, total = left[:, :-1], left[:, -1:]
            right, share = total - left, left.sum(-1) / np.maximum(total.sum(-1), 1)
            gain = gini(total) - share * gini(left) - (1 - share) * gini(right)
            gain[np.minimum(left.sum(-1), right.sum(-1)) < rows_per_node] = 0
            best = gain.argmax(1)
            each = np.arange(len(best))
            gains[at], cuts[at], lefts[at], totals[at[0]] = gain[each, best], best, left[each, best], total[:, 0]
        best, each = gains.argmax(1), np.arange(len(level.nodes))
        gain = gains[each, best]
        return pd.DataFrame(
            {
                "tree": tree,
                "node": level.nodes,
                "feature": np.where(gain > 0, level.tried[each, best], -1),
                "cut": cuts[each, best],
                "gain": gain,
                "counts": list(totals),
                "left": list(lefts[each, best]),
            }
        )

    return choose


def saved_nodes(tree: int, splits: dict, counts: dict, edges: list[list[float]], node: int = 0, number: int = 0) -> list[tuple]:
    """A tree's nodes from ``node`` down as Spark saves them; leaves side by side that predict the same are one."""
    here = np.array(counts[node])
    label, impurity = float(here.argmax()), float(gini(here))
    stats = (label, impurity, here.tolist(), int(here.sum()))
    if node in splits:
        feature, cut, gain = splits[node]
        left = saved_nodes(tree, splits, counts, edges, 2 * node + 1, number + 1)
        right = saved_nodes(tree, splits, counts, edges, 2 * node + 2, number + 1 + len(left))
        if len(left) > 1 or len(right) > 1 or left[0][1][1] != right[0][1][1]:
            split = (feature, [edges[feature][cut]], -1)
            return [(tree, (number, *stats, gain, number + 1, number + 1 + len(left), split)), *left, *right]
    return [(tree, (number, *stats, -1.0, -1, -1, (-1, [], -1)))]


def spark_forest(rows: DataFrame, nodes: list[tuple], features: int, shape: ForestShape) -> RandomForestClassificationModel:
    """The forest as a model of Spark ML, by way of the form in which Spark saves one."""
    spark = rows.sparkSession
    folder = shared_scratch(spark, "forest")

    name, params = folder[-12:], {"impurity": "gini", "maxDepth": shape.depth, "seed": shape.seed}
    more = {"numFeatures": features, "numClasses": 2, "numTrees": shape.trees}
    write_description(spark, description(spark, "RandomForest", name, {**params, "numTrees": shape.trees}, **more), folder)
    trees = [(tree, description(spark, "DecisionTree", name, params), 1.0) for tree in range(shape.trees)]
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(nodes, NODES).coalesce(1).write.parquet(f"{folder}/data")
    return RandomForestClassificationModel.load(folder)


def packed_flags(flags: Sequence[str]) -> Column:
    """Columns of 0 and 1 as the bits of one number, the first one lowest."""
    return reduce(Column.bitwiseOR, [F.shiftleft(F.col(c).cast("long"), i) for i, c in enumerate(flags)])


def fit_forest(
    rows: DataFrame, numbers: Sequence[str], flags: Sequence[str], label: str = "label", shape: ForestShape = ForestShape()
) -> RandomForestClassificationModel:
    """A forest that tells label 1 from 0 by ``numbers`` and by ``flags`` of 0 and 1, in this order; none may be null."""
    packed = rows.select(F.col(label).alias("label"), packed_flags(flags).alias("flags"), *[F.col(c).cast("double") for c in numbers])
    return grow_forest(packed, numbers, len(flags), shape)


def grow_tree(rows: DataFrame, numbers: Sequence[str], flags: int, depth: int, rows_per_node: int) -> DecisionTreeClassificationModel:
    """A decision tree over rows like those of ``grow_forest``."""
    return grow_forest(rows, numbers, flags, ForestShape(1, depth, rows_per_node, single=True)).trees[0]


def grow_forest(rows: DataFrame, numbers: Sequence[str], flags: int, shape: ForestShape) -> RandomForestClassificationModel:
    """``fit_forest`` over rows of ``label``, ``numbers``, and ``flags`` that are the lowest bits of one number."""
    edges = bin_edges(rows, numbers, flags, shape.bins)
    coded, bits = coded_rows(rows, numbers, edges)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The draws go by partition and place, so both must be the same whenever the rows are computed.
    coded = coded.repartition(parts, "code").sortWithinPartitions("code").persist()
    widths = np.array([2 * (len(e) + 1) for e in edges])
    size = 2 ** (shape.depth + 1) - 1
    feature, cut = np.zeros((shape.trees, size), dtype=np.int64), np.zeros((shape.trees, size), dtype=np.int64)
    splits, counts = [{} for _ in range(shape.trees)], [{} for _ in range(shape.trees)]
    growing = {tree: [0] for tree in range(shape.trees)}
    try:
        for depth in range(shape.depth):
            levels = {t: next_level(shape, t, feature[t], cut[t], nodes, widths) for t, nodes in growing.items()}
            counted = coded.mapInArrow(level_counter(levels, depth, bits, shape), "tree int, counts binary")
            chosen = counted.groupBy("tree").applyInPandas(split_chooser(levels, widths, shape.rows_per_node), SPLITS)
            growing = {}
            # A row for each node; one partition, so that the tasks before it choose splits side by side.
            for s in chosen.repartition(1).toLocalIterator():
                t, node = s["tree"], s["node"]
                counts[t][node] = s["counts"]
                if s["feature"] < 0:
                    continue
                feature[t, node], cut[t, node] = s["feature"], s["cut"]
                splits[t][node] = (s["feature"], s["cut"], s["gain"])
                right = [a - b for a, b in zip(s["counts"], s["left"])]
                for child, held in ((2 * node + 1, s["left"]), (2 * node + 2, right)):
                    counts[t][child] = held
                    if min(held) > 0:
                        growing.setdefault(t, []).append(child)
            if not growing:
                break
    finally:
        coded.unpersist()
    nodes = [row for t in range(shape.trees) for row in saved_nodes(t, splits[t], counts[t], edges)]
    return spark_forest(rows, nodes, len(edges), shape)

"""Finds hard negatives: rows of another label that come close to an anchor's positives.

Scores are inner products. Giving each vector one more component, so that all
have the norm of the longest, turns the greatest inner product into the least
distance (Bachrach et al., "Speeding Up the Xbox Recommender System Using a
Euclidean Transformation for Inner-Product Spaces", 2014). Cover trees over
these vectors (Beygelzimer, Kakade and Langford, "Cover Trees for Nearest
Neighbor", 2006) are searched best first: a node's covering radius bounds the
scores below it, nodes outside the wanted range are skipped, and what is left
is scored exactly.

The rows are dealt into cells, each with its own trees; every block of anchors
visits every cell, and the best of all cells are merged.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.common import stored, with_python_workers

POSITIVES = 5
NEGATIVES = 3
# Wanted scores of negatives, as percentages of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 50, 95

TREE_ROWS = 4096
# Groups of up to this many rows are scored at once rather than split further.
LEAF_ROWS = 64
CELL_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 14
SEARCHED_AT_ONCE = 1 << 10

# Sums of products below this are exact in doubles, in any order.
_EXACT = 1 << 53
_ANY = 1 << 60


class Node(NamedTuple):
    centre: int
    radius: float
    rows: np.ndarray  # those not in any child
    children: list[int]


class Tree(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float  # squared, of all vectors once augmented
    nodes: list[Node]


def cover_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm: float) -> Tree:
    """A tree whose nodes cover their rows within half their parent's radius."""
    own = np.einsum("ij,ij->i", vectors, vectors)
    added = np.sqrt(np.maximum(norm - own, 0))

    def distances(centre: int, rows: np.ndarray) -> np.ndarray:
        apart = own[rows] + own[centre] - 2 * (vectors[rows] @ vectors[centre]) + (added[rows] - added[centre]) ** 2
        return np.sqrt(np.maximum(apart, 0))

    nodes: list[Node] = []
    todo = [(np.arange(len(ids)), None)]
    while todo:
        rows, parent = todo.pop()
        radius = float(distances(rows[0], rows).max())
        if parent is not None:
            nodes[parent].children.append(len(nodes))
        loose, rest = [rows], rows[:0]
        if len(rows) > LEAF_ROWS and radius > 0:
            loose, rest = [rows[:0]], rows
        while len(rest):
            near = distances(rest[0], rest) <= radius / 2
            near[0] = True
            group, rest = rest[near], rest[~near]
            if len(group) > LEAF_ROWS:
                todo.append((group, len(nodes)))
            else:
                loose.append(group)
        nodes.append(Node(int(rows[0]), radius, np.concatenate(loose), []))
    return Tree(ids, labels, vectors, norm, nodes)


class Search:
    """The best rows for each anchor in each of its ranges of scores.

    ``low`` and ``high`` have a row per anchor and a column per range.
    """

    def __init__(self, ids, labels, vectors, low, high, best: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.best, self.same_label = low, high, best, same_label
        self.norms = np.einsum("ij,ij->i", vectors, vectors)
        self.anchor, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))
        self.choose()

    def choose(self) -> list[np.ndarray]:
        """Keeps the best rows of each range; returns their places by range."""
        order = np.lexsort((self.id, -self.score, self.anchor))
        anchor, score = self.anchor[order], self.score[order]
        least = np.where(self.low <= self.high, self.low, _ANY)
        chosen = []
        for i in range(self.low.shape[1]):
            inside = np.flatnonzero((score >= self.low[anchor, i]) & (score <= self.high[anchor, i]))
            rank = np.arange(len(inside)) - np.searchsorted(anchor[inside], anchor[inside])
            last = inside[rank == self.best - 1]
            least[anchor[last], i] = score[last]
            chosen.append(inside[rank < self.best])
        # Scores that can still enter one of the anchor's ranges.
        self.least, self.most = least.min(axis=1), self.high.max(axis=1)
        kept, places = np.unique(np.concatenate(chosen), return_inverse=True)
        self.anchor, self.score, self.id = anchor[kept], score[kept], self.id[order][kept]
        return np.split(places, np.cumsum([len(c) for c in chosen])[:-1])

    def visit(self, tree: Tree) -> None:
        everyone = np.arange(len(self.ids))
        heap = [(0.0, 0, everyone, np.full(len(everyone), np.inf), np.full(len(everyone), -np.inf))]
        while heap:
            _, at, anchors, upper, lower = heapq.heappop(heap)
            anchors = anchors[(upper >= self.least[anchors]) & (lower <= self.most[anchors])]
            if not len(anchors):
                continue
            node = tree.nodes[at]
            if len(node.rows):
                self.verify(tree, node.rows, anchors)
            if node.children:
                below = [tree.nodes[child] for child in node.children]
                products = self.vectors[anchors] @ tree.vectors[[n.centre for n in below]].T
                both = (self.norms[anchors] + tree.norm)[:, None]
                apart, radius = np.sqrt(np.maximum(both - 2 * products, 0)), np.array([n.radius for n in below])
                slack = 1 + both * 1e-9
                upper = (both - np.maximum(apart - radius, 0) ** 2) / 2 + slack
                lower = (both - (apart + radius) ** 2) / 2 - slack
                for i, child in enumerate(node.children):
                    heapq.heappush(heap, (-upper[:, i].max(), child, anchors, upper[:, i], lower[:, i]))

    def verify(self, tree: Tree, rows: np.ndarray, anchors: np.ndarray) -> None:
        scores = self.vectors[anchors] @ tree.vectors[rows].T
        good = (scores >= self.least[anchors][:, None]) & (scores <= self.most[anchors][:, None])
        a, r = np.nonzero(good)
        of, row = anchors[a], rows[r]
        fits = ((self.labels[of] == tree.labels[row]) == self.same_label) & (self.ids[of] != tree.ids[row])
        if fits.any():
            self.anchor = np.r_[self.anchor, of[fits]]
            self.score = np.r_[self.score, scores[a[fits], r[fits]].astype(np.int64)]
            self.id = np.r_[self.id, tree.ids[row[fits]]]
            self.choose()


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of ``size`` doubles; shorter vectors end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), size))
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _grow(batches: Iterator[pa.RecordBatch], size: int, norm: float) -> Iterator[pa.RecordBatch]:
    """Trees of up to ``TREE_ROWS`` rows, from rows sorted by cell."""
    for batch in batches:
        cells = batch["cell"].to_numpy()
        bounds = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1], True]) if len(cells) else []
        parts = [(at, min(end - at, TREE_ROWS)) for start, end in zip(bounds, bounds[1:]) for at in range(start, end, TREE_ROWS)]
        for at, length in parts:
            cell, ids, labels, vectors = batch.slice(at, length).columns
            tree = cover_tree(ids.to_numpy(), labels.to_numpy(), _matrix(vectors, size), norm)
            # Whole numbers of this size take less room than doubles.
            small = tree._replace(vectors=tree.vectors.astype(np.min_scalar_type(-int(norm**0.5) - 1)))
            yield pa.RecordBatch.from_arrays([cell[:1], pa.array([pickle.dumps(small)])], names=["cell", "tree"])


def _search_cell(trees: pa.Table, anchors: pa.Table, size: int, best: int, same_label: bool) -> pa.Table:
    names = ["anchor_id", "range", "id", "score"]
    parts = [[np.empty(0, dtype=np.int64)] * 4]
    for start in range(0, len(anchors) if len(trees) else 0, SEARCHED_AT_ONCE):
        block = anchors.slice(start, SEARCHED_AT_ONCE).combine_chunks()
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        low, high = (_ranges(block[c].combine_chunks()) for c in ("low", "high"))
        search = Search(ids, labels, _matrix(block["vector"].combine_chunks(), size), low, high, best, same_label)
        for data in trees["tree"]:
            tree = pickle.loads(data.as_py())
            search.visit(tree._replace(vectors=tree.vectors.astype(np.float64)))
        for i, places in enumerate(search.choose()):
            parts.append([ids[search.anchor[places]], np.full(len(places), i), search.id[places], search.score[places]])
    return pa.table([np.concatenate(column) for column in zip(*parts)], names=names)


def _ranges(bounds: pa.Array) -> np.ndarray:
    """Bounds by anchor and range; anchors with fewer ranges get empty ones."""
    lengths = bounds.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(bounds), max(lengths.max(initial=0), 1)), dtype=np.int64)
    used = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[used] = bounds.flatten().to_numpy()
    return matrix


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows per key by score, then id, numbered by ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``rows`` has vec_id, label (whole numbers) and vector (an array of whole
    numbers). An anchor's positives are the ``POSITIVES`` other rows of its
    label with the highest scores; ties go to the smaller vec_id. Returns the
    first ``NEGATIVES`` rows of other labels whose score is 50 to 95 percent
    of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows with a NULL id, label, vector or component take no part. A vec_id that
    occurs several times counts once, with its least label and vector. Shorter
    vectors count as if they ended in zeros. Other columns don't matter, and an
    empty table gives no rows. Scores are exact; vectors whose squared norm
    reaches 2**53 raise a ValueError.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    once = (
        with_python_workers(rows).where(whole).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    once = stored(once, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, anchors, norm, size = (
        x or 0 for x in once.agg(F.count("*"), F.count_if("anchor"), F.max(squares), F.max(F.size("vector"))).first()
    )
    if norm >= _EXACT:
        raise ValueError("vectors are too long for exact scores: scale them down before rounding")

    cells = max(-(-count // CELL_ROWS), once.sparkSession.sparkContext.defaultParallelism)
    blocks = max(-(-anchors // BLOCK_ANCHORS), 1)
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int")
    dealt = once.select(cell.alias("cell"), "vec_id", "label", "vector").repartition(cells, "cell")
    trees = stored(dealt.sortWithinPartitions("cell").mapInArrow(lambda batches: _grow(batches, size, norm), "cell int, tree binary"), "trees")

    def search(asking: DataFrame, best: int, same_label: bool) -> DataFrame:
        visits = asking.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(blocks)).cast("int"))
        visits = visits.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
        ready = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return ready.groupBy("cell", "block").cogroup(visits.groupBy("cell", "block")).applyInArrow(
            lambda trees, anchors: _search_cell(trees, anchors, size, best, same_label),
            "anchor_id long, range long, id long, score long",
        )

    asking = once.where("anchor").select("vec_id", "label", "vector")
    anything = asking.withColumns({"low": F.array(F.lit(-_ANY)), "high": F.array(F.lit(_ANY))})
    positives = (
        _best(search(anything, POSITIVES, True), ["anchor_id"], POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    )
    positives = stored(positives, "positives")
    # floor(x / 100) for whole x of either sign, and the same rounded up.
    down = lambda x: (x - F.pmod(x, F.lit(100))) / 100
    ranges = positives.select(
        "vec_id",
        F.transform("positives", lambda p: -down(-LOW_PERCENT * p["score"]).cast("long")).alias("low"),
        F.transform("positives", lambda p: down(HIGH_PERCENT * p["score"]).cast("long")).alias("high"),
    )
    negatives = search(asking.join(ranges, "vec_id"), NEGATIVES, False)
    positive = F.get("positives", F.col("range").cast("int"))
    return (
        _best(negatives, ["anchor_id", "range"], NEGATIVES)
        .join(positives.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
        .select("anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
    )

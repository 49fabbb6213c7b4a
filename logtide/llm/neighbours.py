"""Approximate nearest neighbours by inner product, from a random-projection tree.

The tree is fitted on a bounded sample and then indexes every row.  A query opens the leaves
nearest to it, as many as the sample showed to be needed for the target recall, and the rows
of opened leaves are ranked exactly.  Vectors without any structure have neighbours in nearly
every leaf, and then nearly all rows are compared.

For inner products, each vector gets one more coordinate that brings all to the same
length; the nearest vector is then the one with the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of the fit: sampled vectors, and queries among them that measure recall.
SAMPLE = 20_000
TRIALS = 200
TARGET_RECALL = 0.97
#: Numbers that a task holds at a time: in the vectors of a block of leaves, and in scores.
BLOCK_NUMBERS = 4_000_000
SCORES = 1_000_000
#: Blocks of a small table, so that several tasks share it.
LEAST_BLOCKS = 16


class Tree(NamedTuple):
    normals: np.ndarray  #: one unit normal per inner node, level by level
    cuts: np.ndarray     #: the value at which each node splits
    depth: int
    longest: float       #: length to which all vectors are brought
    leaves: int = 1      #: leaves that a query opens

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        lifted, node = self.lift(vectors), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.einsum("ij,ij->i", lifted, self.normals[node]) > self.cuts[node])
        return node - (2**self.depth - 1)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """All leaves for each query, nearest first: by the widest split on the way that has the query on its other side."""
        margins = queries @ self.normals[:, :-1].T - self.cuts
        cost = np.full((len(queries), 1), -np.inf)
        for level in range(self.depth):
            own = margins[:, 2**level - 1: 2 ** (level + 1) - 1]
            cost = np.stack([np.maximum(cost, own), np.maximum(cost, -own)], axis=2).reshape(len(queries), -1)
        return np.argsort(cost, axis=1, kind="stable")


def fit_tree(sample: np.ndarray, rows: int, longest: float, top: int) -> Tree:
    """A tree for `rows` vectors, split at medians of the sample, and the number of leaves to open."""
    depth = int(np.clip(np.log2(max(rows, 1) / 400), 0, min(9, np.log2(max(len(sample), 1) / 8 + 1))))
    inner, random = 2**depth - 1, np.random.default_rng(7)
    tree = Tree(np.zeros((inner, sample.shape[1] + 1)), np.zeros(inner), depth, longest)
    lifted = tree.lift(sample)
    members = {0: np.arange(len(sample))}
    for node in range(inner):
        own = members.pop(node)
        direction = random.standard_normal(lifted.shape[1])
        if len(own) > 1:
            a, b = random.choice(own, 2, replace=False)
            if (lifted[a] != lifted[b]).any():
                direction = lifted[a] - lifted[b]
        tree.normals[node] = direction / np.linalg.norm(direction)
        values = lifted[own] @ tree.normals[node]
        tree.cuts[node] = cut = np.median(values) if len(own) else 0.0
        members[2 * node + 1], members[2 * node + 2] = own[values <= cut], own[values > cut]
    if depth == 0:
        return tree
    # How many leaves it takes to meet each true neighbour of the trial queries.
    trials = random.choice(len(sample), min(TRIALS, len(sample)), replace=False)
    homes = tree.route(sample)
    needed = []
    for q, order in zip(trials, tree.search(sample[trials])):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        needed.append(np.argsort(order)[homes[np.argsort(-scores)[:top]]] + 1)
    return tree._replace(leaves=int(np.quantile(np.concatenate(needed), TARGET_RECALL, method="higher")))


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & (F.size("v") > 0) & finite)
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).where("norm > 0"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _visits(block: np.ndarray, asks: bool, batch: pa.RecordBatch, counts: np.ndarray, leaves: np.ndarray) -> pa.RecordBatch:
    """Rows or queries of a batch with their block, and the leaves there that each is in or opens."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.full(len(block), asks)), batch["id"], batch["v"],
                                       pa.ListArray.from_arrays(offsets, leaves)], ["block", "asks", "id", "v", "leaf"])


class _Block:
    """The rows of some leaves, ready to be compared with queries."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        ids, leaves, data = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((ids, leaves))
        self.ids, self.data, leaves = ids[order], data[order], leaves[order]
        found, starts = np.unique(leaves, return_index=True)
        self.leaves = []
        for leaf, start, end in zip(found.tolist(), starts, [*starts[1:], len(leaves)]):
            # Equal vectors are multiplied once, so that rounding cannot tell copies apart.
            seen: dict[bytes, int] = {}
            column = np.array([seen.setdefault(v.tobytes(), len(seen)) for v in self.data[start:end]])
            first = np.unique(column, return_index=True)[1] + start
            once = np.sort(np.unique(np.column_stack([self.ids[start:end], column]), axis=0, return_index=True)[1])
            self.leaves.append((leaf, once + start, first, column[once]))

    def nearest(self, asked_ids: np.ndarray, asked: np.ndarray, opened: pa.Array, top: int) -> pa.RecordBatch:
        """The best rows for each query among the leaves that it opened."""
        visitor, visited = np.repeat(np.arange(len(opened)), opened.value_lengths().to_numpy()), opened.flatten().to_numpy()
        best_q, best_r = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        best = np.full((len(asked), top), -np.inf)  # each query's best scores so far
        for leaf, rows, first, column in self.leaves:
            visitors, ids = visitor[visited == leaf], self.ids[rows]
            step = max(1, SCORES // len(ids))
            for qs in (visitors[i: i + step] for i in range(0, len(visitors), step)):
                scores = asked[qs] @ self.data[first].T
                if len(first) < len(ids):
                    scores = scores[:, column]
                scores[asked_ids[qs][:, None] == ids[None, :]] = -np.inf
                pool = np.concatenate([best[qs], scores], axis=1)
                pool.partition(len(ids), axis=1)
                best[qs] = pool[:, len(ids):]
                # All rows above the last place, then as many of those level with it as fit, by smaller id.
                last = pool[:, len(ids), None]
                above, level = scores > last, scores == last
                room = top - above.sum(axis=1, keepdims=True)
                place, picked = np.nonzero(above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= room)))
                best_q.append(qs[place])
                best_r.append(rows[picked])
        q, r = np.concatenate(best_q), np.concatenate(best_r)
        score = np.concatenate([np.empty(0), *((asked[q[i: i + 10_000]] * self.data[r[i: i + 10_000]]).sum(axis=1) for i in range(0, len(q), 10_000))])
        order = np.lexsort((self.ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        # Of several rows with one id the best counts, and the query's own id never does.
        once = np.zeros(len(q), bool)
        once[np.unique(np.column_stack([q, self.ids[r]]), axis=0, return_index=True)[1]] = True
        once &= asked_ids[q] != self.ids[r]
        q, r, score = q[once], r[once], score[once]
        near = np.arange(len(q)) - np.searchsorted(q, q) < top
        return pa.RecordBatch.from_arrays([asked_ids[q[near]], self.ids[r[near]], score[near]], ["query_id", "vec_id", "score"])


def rank_blocks(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for each query that visits it.

    Batches are sorted by block, its rows before its queries: one block is held at a time, and queries pass by it.
    """
    parts, block, held = [], None, None
    for batch in batches:
        number, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
        turns = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for start, end in zip([0, *turns], [*turns, len(number)]):
            if start == end:
                continue
            run = batch.slice(start, end - start)
            if number[start] != held:
                parts, block, held = [], None, number[start]
            ids, vectors = run["id"].to_numpy(), _matrix(run["v"])
            if not asks[start]:
                parts.append((ids, run["leaf"].flatten().to_numpy(), vectors))
                continue
            if parts:
                block, parts = _Block(parts), []
            if block:
                yield block.nearest(ids, vectors, run["leaf"], top)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 20, vec_id: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """The `top` rows of `vectors` with the largest inner product for each row of `queries`.

    Returns query_id, rank from 1, vec_id and score, equal scores by smaller vec_id.  A query never
    finds a row of its own id.  Vectors that are null, zero or of another dimension than most, or that
    hold a null or non-finite number, take no part; nor do rows without an id.  Of rows that share an
    id, each takes part as a candidate, but one id is returned once, with its best score.
    """
    spark = vectors.sparkSession
    index = _usable(vectors, vec_id, embedding)
    asked = _usable(queries, vec_id, embedding)
    found = (index.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("rows"), F.max("norm").alias("longest"))
             .orderBy(F.desc("rows"), "size").first())
    if found is None:
        return spark.createDataFrame([], "query_id long, vec_id long, score double").selectExpr("query_id", "0 rank", "vec_id", "score")
    index, asked = (d.where(F.size("v") == found["size"]).drop("norm") for d in (index, asked))
    # At most SAMPLE vectors reach the driver, whatever the size of the table.
    sample = index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    tree = fit_tree(_matrix(sample["v"].combine_chunks()), found["rows"], found["longest"], top)
    shared = spark.sparkContext.broadcast(tree)

    def count_leaves(batches):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.route(_matrix(batch["v"])))], ["leaf"])

    # Neighbouring leaves share a block of bounded size; a leaf may go over several, which its queries all visit.
    sizes = np.zeros(2**tree.depth, np.int64)
    for r in index.mapInArrow(count_leaves, "leaf long").groupBy("leaf").count().collect():  # a tree of bounded size
        sizes[r["leaf"]] = r["count"]
    block_rows = max(1, min(BLOCK_NUMBERS // found["size"], found["rows"] // LEAST_BLOCKS))
    ends = np.cumsum(sizes)
    first, last = (ends - sizes) // block_rows, np.maximum(ends - 1, ends - sizes) // block_rows

    def place(batches):
        for batch in batches:
            if len(batch):
                leaf = shared.value.route(_matrix(batch["v"]))
                block = first[leaf] + np.arange(len(leaf)) % (last - first + 1)[leaf]
                yield _visits(block, False, batch, np.ones(len(leaf), int), leaf)

    def ask(batches):
        for batch in batches:
            if len(batch):
                opened = np.zeros((len(batch), len(sizes)), bool)
                np.put_along_axis(opened, shared.value.search(_matrix(batch["v"]))[:, :shared.value.leaves], True, axis=1)
                for block in range(last.max() + 1):
                    inside = np.flatnonzero((first <= block) & (block <= last) & (sizes > 0))
                    visitor, leaf = np.nonzero(opened[:, inside])
                    visitors, counts = np.unique(visitor, return_counts=True)
                    yield _visits(np.full(len(visitors), block), True, batch.take(pa.array(visitors)), counts, inside[leaf])

    schema = "block long, asks boolean, id long, v array<double>, leaf array<long>"
    partial = (index.mapInArrow(place, schema).unionByName(asked.mapInArrow(ask, schema))
               .repartition("block").sortWithinPartitions("block", "asks")
               .mapInArrow(lambda batches: rank_blocks(batches, top), "query_id long, vec_id long, score double")
               .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))

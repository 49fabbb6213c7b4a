"""A Merkle manifest of a table: one digest that proves every row, and proofs for rows handed out.

Rows are leaves, in order, of one hash tree per group; the groups' roots are the leaves of a top tree.
Each node is the digest of up to 16 consecutive nodes below it.

Proofs for many rows overlap, so they are made together.  The rows of one block first list the smallest
set of nodes that they cannot derive themselves.  These are fetched in one join; the block then derives
the nodes its rows share and writes out each row's own proof.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

#: Nodes under one parent, and levels that one task builds at a time from a block of FANOUT**HEIGHT nodes.
FANOUT = 16
HEIGHT = 2
BLOCK = FANOUT ** HEIGHT
#: Stands for the top tree; other trees are named by the position of their first row.
TOP = -1

NODES = "tree long, level int, place long, size long, digest string"


class Manifest(NamedTuple):
    rows: DataFrame   #: tree, place, size (rows of the tree), digest, and the input row
    roots: DataFrame  #: tree, place, size, digest: each tree's root, as a leaf of the top tree
    nodes: DataFrame  #: every node above the rows (see NODES)


def row_digest(columns: Sequence[str], **replaced: Column) -> Column:
    """SHA-256 in lowercase hex over the columns' values: each as its UTF-8 length, a colon and the value; null as a dash."""
    values = [replaced.get(c, F.col(c)).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """Writes the rows in order of group, key and digest and adds tree, place (from 0) and size; a group may span many partitions."""
    keys = ["group", "key", "digest"]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    # `at` holds the partition in its upper bits.  It was written, so a retried task cannot change it.
    spark = rows.sparkSession
    rows = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy("run_group")
    earlier = whole.orderBy("run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (rows.groupBy(F.col("part").alias("run_part"), F.col("group").alias("run_group")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
            .select("run_part", "run_group", F.min("start").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                    (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift")))
    (rows.join(runs, (F.col("part") == F.col("run_part")) & F.col("group").eqNullSafe(F.col("run_group")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "run_part", "run_group", "shift")
     .write.parquet(f"{folder}/numbered"))
    return spark.read.parquet(f"{folder}/numbered")


def _block_nodes(block: pa.Table) -> pa.Table:
    """The nodes above one block: HEIGHT levels, or fewer if the tree ends earlier."""
    block = block.sort_by("place")
    tree, level, size = (block.column(c)[0].as_py() for c in ("tree", "level", "size"))
    first, nodes, out = block.column("place")[0].as_py(), block.column("digest").to_pylist(), []
    for _ in range(HEIGHT):
        if size == 1:
            break
        nodes = [_digest(nodes[i: i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        level, first, size = level + 1, first // FANOUT, -(-size // FANOUT)
        out += [(tree, level, first + i, size, node) for i, node in enumerate(nodes)]
    return pa.table(dict(zip(("tree", "level", "place", "size", "digest"), zip(*out))), schema=_NODE_SCHEMA)


_NODE_SCHEMA = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])


def _grown(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of the leaves' trees, the leaves as level 0 included."""
    spark = leaves.sparkSession
    nodes = current = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    for step in range(64):
        if largest <= 1:
            break
        (current.where("size > 1").groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(_block_nodes, NODES)
         .write.parquet(f"{folder}/{step}"))
        grown = spark.read.parquet(f"{folder}/{step}")
        nodes, current = nodes.unionByName(grown), grown.where(F.col("level") == HEIGHT * (step + 1))
        largest = -(-largest // BLOCK)
    return nodes


def build_manifest(rows: DataFrame, shared: str, group: str, order: Sequence[str], digest: str) -> Manifest:
    """Builds the trees of a table with one digest per row; working tables go to a new folder under `shared`.

    Rows of a group are ordered by `order`, then by digest, so repeated keys have a fixed place.  Groups are
    ordered by their key.  Nulls come first in both; a null group is a group.  An empty table has no roots.
    All columns are kept in one, `row`, so their names do not matter.
    """
    folder = f"{shared}/manifest-{uuid.uuid4().hex}"
    leaves = _numbered(rows.select(F.col(group).alias("group"), F.struct(*order).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row")),
                       f"{folder}/rows")
    nodes = _grown(leaves, f"{folder}/nodes")
    roots = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("group"), F.col("tree").alias("key"), "digest")
    roots = _numbered(roots, f"{folder}/roots").withColumn("tree", F.col("group"))
    return Manifest(leaves, roots.select(F.col("key").alias("tree"), "place", "size", "digest"), nodes.unionByName(_grown(roots, f"{folder}/top")))


def missing_nodes(places: Sequence[int], size: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the fewest nodes from which, with the leaves at `places`, a tree of `size` leaves is derived."""
    level, known = 0, sorted(set(places))
    while size > 1:
        have, parents = set(known), sorted({p // FANOUT for p in known})
        for parent in parents:
            for child in range(parent * FANOUT, min((parent + 1) * FANOUT, size)):
                if child not in have:
                    yield level, child
        level, known, size = level + 1, parents, -(-size // FANOUT)


def _siblings(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, list[str]]], str]:
    """Per level, the children of each node above the leaves; and the root."""
    levels, nodes, level = [], leaves, 0
    while size > 1:
        runs = {p: [nodes[c] if c in nodes else fetched[level, c] for c in range(p * FANOUT, min((p + 1) * FANOUT, size))]
                for p in sorted({c // FANOUT for c in nodes})}
        levels.append(runs)
        nodes, level, size = {p: _digest(run) for p, run in runs.items()}, level + 1, -(-size // FANOUT)
    return levels, next(iter(nodes.values()))


def prove_rows(manifest: Manifest, claimed: str | None = None) -> DataFrame:
    """Proves each of the manifest's rows, or those of a filtered copy of `manifest.rows`.

    Returns the rows with leaf, subroot, root, proof_sha256 (digest of all siblings on the way to the
    root, joined), folded_root (derived from the `claimed` digest and the siblings) and verified (whether that
    is the root).  Without `claimed`, or where it is null, the row's own digest is folded.  These columns
    replace input columns of the same names.
    """
    block = F.floor(F.col("place") / BLOCK).alias("block")
    rows = manifest.rows.select("tree", block, "place", "size", "digest", "row",
                                F.coalesce(F.col(f"row.`{claimed}`" if claimed else "digest"), F.col("digest")).alias("claim"))
    blocks = (rows.groupBy("tree", "block").agg(F.collect_set("place").alias("places"), F.max("size").alias("size"))
              .join(manifest.roots.select("tree", F.col("place").alias("top_place"), F.col("size").alias("top_size")), "tree"))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                above = (r["tree"], r["block"], r["top_place"], r["top_size"])
                out += [(*above, r["tree"], *node) for node in missing_nodes(r["places"], r["size"])]
                out += [(*above, TOP, *node) for node in missing_nodes([r["top_place"]], r["top_size"])]
                out.append((*above, None, None, None))  # a block that misses nothing still learns its place in the top tree
            yield pa.RecordBatch.from_pylist([dict(zip(wanted_schema.names, x)) for x in out], schema=wanted_schema)

    wanted_schema = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("top_place", pa.int64()), ("top_size", pa.int64()),
                               ("node_tree", pa.int64()), ("level", pa.int32()), ("node_place", pa.int64())])
    nodes = manifest.nodes.select(F.col("tree").alias("node_tree"), "level", F.col("place").alias("node_place"), F.col("digest").alias("node"))
    fetched = (blocks.mapInArrow(wanted, "tree long, block long, top_place long, top_size long, node_tree long, level int, node_place long")
               .join(nodes, ["node_tree", "level", "node_place"], "left"))

    def prove(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        known: dict[bool, dict] = {True: {}, False: {}}
        for r in fetched.to_pylist():
            if r["level"] is not None:
                known[r["node_tree"] == TOP][r["level"], r["node_place"]] = r["node"]
        top_place, top_size = (fetched.column(c)[0].as_py() for c in ("top_place", "top_size"))
        places, leaves = rows.column("place").to_pylist(), rows.column("digest").to_pylist()
        levels, subroot = _siblings(dict(zip(places, leaves)), rows.column("size")[0].as_py(), known[False])
        top_levels, root = _siblings({top_place: subroot}, top_size, known[True])
        # From the root down: what follows a node's own siblings in the proofs below it.
        tails, place = {0: ""}, top_place
        for level in range(len(top_levels)):
            run, at = top_levels[level][place // FANOUT], place % FANOUT
            tails[0] += "".join(run[:at] + run[at + 1:])
            place //= FANOUT
        for runs in reversed(levels[1:]):
            tails = {p * FANOUT + i: "".join(run[:i] + run[i + 1:]) + tails[p] for p, run in runs.items() for i in range(len(run))}
        proofs, folded = [], []
        for place, claim in zip(places, rows.column("claim").to_pylist()):
            run, at = levels[0][place // FANOUT] if levels else [claim], place % FANOUT
            proofs.append(_digest([*run[:at], *run[at + 1:], tails[place // FANOUT]]))
            for way, spot in ((levels, place), (top_levels, top_place)):
                for runs in way:
                    run, at = runs[spot // FANOUT], spot % FANOUT
                    claim, spot = _digest([*run[:at], claim, *run[at + 1:]]), spot // FANOUT
            folded.append(claim)
        n = rows.num_rows
        return pa.table([rows.column("row"), pa.array(leaves), pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs),
                         pa.array(folded), pa.array([f == root for f in folded])],
                        names=["row", *results])

    results = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    row = rows.schema["row"].dataType
    schema = StructType([StructField("row", row), *[StructField(c, StringType()) for c in results[:-1]], StructField("verified", BooleanType())])
    proved = rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(prove, schema)
    return proved.select(*[F.col(f"row.`{c}`") for c in row.names if c not in results], *results)

"""A Merkle tree over the rows of a dataset, with a witness for every row.

Rows are the leaves of one tree for each source, and the roots of these trees
are the leaves of the tree above them. FAN_OUT consecutive nodes make their
parent, and the last run of a level may hold fewer.

Nodes are appended in order. A run that is full becomes a node of the level
above, and each node of the run then has its witness: its place and the other
nodes. Appends are aligned: a task takes BLOCK_ROWS consecutive leaves, which
fill whole subtrees, and the blocks' roots are appended in the same way in turn.
Their witnesses extend those of all leaves below.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.llm.words import saved

FAN_OUT = 16
#: Levels that a block of leaves fills, and its leaves.
BLOCK_LEVELS = 3
BLOCK_ROWS = FAN_OUT ** BLOCK_LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = pa.list_(pa.struct([("at", pa.int32()), ("others", pa.string())]))
_NODE = "struct<place: bigint, node: string, doc_id: bigint, received: string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(columns: dict[str, Column]) -> Column:
    """The digest of a row: each value after its length in bytes, or ``-`` if it is null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns.values()]
    return F.sha2(F.concat(*parts), 256)


class OpenTree:
    """Subtrees that grow by appended nodes.

    ``witnesses[level]`` holds, for each node of a completed run, its place in
    the run and the other nodes' digests joined in order.
    """

    def __init__(self):
        self.open: list[list[str]] = [[]]
        self.witnesses: list[list[tuple[int, str]]] = [[]]

    def append(self, node: str, level: int = 0) -> None:
        if level == len(self.open):
            self.open.append([])
            self.witnesses.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        whole = "".join(run)
        self.witnesses[level] += [(at, whole[:64 * at] + whole[64 * at + 64:]) for at in range(len(run))]
        self.append(digest(whole), level + 1)

    def close(self, levels: int | None = None) -> str:
        """The root after so many levels, or else once a single node is left."""
        level = 0
        while level < levels if levels else len(self.witnesses[level]) + len(self.open[level]) > 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        self.height = level
        return self.open[level][0]

    def steps(self, leaf: int) -> list[tuple[int, str]]:
        """The witness of a leaf up to the closed root."""
        return [self.witnesses[level][leaf // FAN_OUT ** level] for level in range(self.height)]


def folded(node: str, steps: list[tuple[int, str]]) -> str:
    """The root that a node and its witness lead to."""
    for at, others in steps:
        node = digest(others[:64 * at] + node + others[64 * at:])
    return node


def _grown(block: int, nodes: list[str]) -> tuple[OpenTree, str]:
    """A block's subtree. A first block that isn't full has no other beside it, so it ends at its single root."""
    tree = OpenTree()
    for node in nodes:
        tree.append(node)
    return tree, tree.close(BLOCK_LEVELS if block else None)


def _rooted(batches):
    for batch in batches:
        roots = [_grown(block, nodes.values.field("node").to_pylist())[1] for block, nodes in zip(batch.column(1).to_pylist(), batch.column(2))]
        yield pa.record_batch([*batch.columns, pa.array(roots, pa.string())], names=["tree", "block", "nodes", "root"])


def _blocks(nodes: DataFrame) -> DataFrame:
    """The nodes of each tree in aligned blocks, each with its root."""
    row = F.struct("place", "node", "doc_id", "received")
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK_ROWS).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("nodes"))
    return saved(grouped.mapInArrow(_rooted, f"tree string, block long, nodes array<{_NODE}>, root string"), "tree-blocks")


def _expanded(batches):
    """The witness of each node of a block, continued by that of the block's root."""
    for batch in batches:
        for tree, block, nodes, root, above in zip(*(c.to_pylist() for c in batch.columns)):
            grown, _ = _grown(block, [n["node"] for n in nodes])
            above = [(s["at"], s["others"]) for s in above]
            steps = [[{"at": a, "others": o} for a, o in grown.steps(i) + above] for i in range(len(nodes))]
            yield pa.record_batch({"tree": pa.array([tree] * len(nodes), pa.string()), "place": pa.array([n["place"] for n in nodes], pa.int64()),
                                   "root": pa.array([root] * len(nodes), pa.string()), "steps": pa.array(steps, _STEPS)})


def _witnesses(nodes: DataFrame) -> DataFrame:
    """tree, place, root and steps of each node; steps lead from the node to the root of its tree."""
    blocks = _blocks(nodes)
    if blocks.agg(F.max("block")).first()[0]:
        above = _witnesses(_appended(blocks)).withColumnRenamed("place", "block")
        joined = blocks.drop("root").join(above, ["tree", "block"]).select("tree", "block", "nodes", "root", "steps")
    else:
        joined = blocks.withColumn("steps", F.array().cast("array<struct<at: int, others: string>>"))
    return joined.mapInArrow(_expanded, "tree string, place long, root string, steps array<struct<at: int, others: string>>")


def _appended(blocks: DataFrame) -> DataFrame:
    """The roots of blocks as the nodes to append next."""
    none = (F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("received"))
    return blocks.select("tree", F.col("block").alias("place"), F.col("root").alias("node"), *none)


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Adds the place of each row in its tree, from 0. A large tree is sorted by many tasks."""
    ranged = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), name)
    # a row for each part and tree in it
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    return ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("at") - F.col("first"))


def _verified(batches):
    for batch in batches:
        out: dict[str, list] = {n: [] for n in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")}
        for block, nodes, subroot, root, above in zip(*(c.to_pylist() for c in batch.columns)):
            grown, _ = _grown(block, [n["node"] for n in nodes])
            above = [(s["at"], s["others"]) for s in above]
            upper = "".join(others for _, others in above)
            for i, n in enumerate(nodes):
                steps = grown.steps(i)
                proof = digest("".join(others for _, others in steps) + upper)
                row = (n["doc_id"], n["node"], subroot, root, proof, folded(n["received"], steps + above))
                for values, value in zip(out.values(), row):
                    values.append(value)
        yield pa.record_batch({k: pa.array(v, pa.int64() if k == "doc_id" else pa.string()) for k, v in out.items()})


def verified_manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of documents, and whether the copies received lead to its root.

    ``docs`` has COLUMNS. ``received`` gives columns as they arrived, where these
    differ from the recorded ones. Returns for each row doc_id, leaf (its
    digest), subroot (of its source), root (of all), proof_sha256 (the digest of
    its witness), folded_root (the root that the received row and the recorded
    witness lead to) and verified (whether that is the root).

    Sources are ordered by their bytes, and rows by doc_id, null first in both;
    rows that share a doc_id are ordered by their digests and are leaves of their
    own. An empty table gives no rows. Other columns are not read.

    Only digests are shuffled. A source of any size is cut into blocks of
    BLOCK_ROWS leaves, and nothing but the largest block number of each level
    passes through the driver.
    """
    recorded = {c: F.col(c) for c in COLUMNS}
    tree = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), leaf_of(recorded).alias("node"),
                         leaf_of(recorded | (received or {})).alias("received"))
    blocks = _blocks(_placed(leaves, ["doc_id", "node"], "leaves"))
    inner = saved(_witnesses(_appended(blocks)), "block-witnesses")
    sources = inner.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("node"),
                                              F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("received"))
    sources = saved(_placed(sources, ["source"], "sources"), "placed-sources")
    outer = (_witnesses(sources).select("place", F.col("root").alias("all"), F.col("steps").alias("last"))
             .join(sources.select("place", F.col("source").alias("tree")), "place").drop("place"))
    above = inner.join(outer, "tree").select("tree", F.col("place").alias("block"), F.col("root").alias("subroot"), "all",
                                             F.concat("steps", "last").alias("steps"))
    rows = blocks.join(above, ["tree", "block"]).select("block", "nodes", "subroot", "all", "steps").mapInArrow(
        _verified, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))

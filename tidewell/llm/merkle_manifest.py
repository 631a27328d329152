"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are leaves, listed by group and id. Every ``ARITY`` neighbours become one digest, until each
group has a single subroot, and the subroots become the root in the same way. A node keeps the
state its hash had before each child. To see what a changed row does to the root, folding resumes
that state with the new digest and adds only the siblings to its right.

Leaves are dealt into blocks of whole subtrees, each folded by one task; the few nodes above the
blocks are built by grouped joins, so neither a task nor the driver ever holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import Steps, stored

ARITY = 8
#: Levels of the tree within a block: 4,096 leaves.
BLOCK_LEVELS = 4
BLOCK = ARITY ** BLOCK_LEVELS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(df: DataFrame, group: str, order: Sequence[str], step: Steps) -> DataFrame:
    """Adds ``position``, a row's place from 0 within its group by ``order``, and ``size``, the group's rows.

    Rows are sorted over all partitions, so one group may spread over many tasks; the places where
    partitions begin follow from their row counts. Nulls come first.
    """
    placed = step(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    partition = F.shiftright("_at", 33)
    counts = placed.groupBy(group, partition.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    in_group = Window.partitionBy(group)  # one row for each partition that holds the group
    starts = counts.select(
        F.col(group).alias("_group"), "_part", "_first", F.sum("_n").over(in_group).alias("size"),
        (F.sum("_n").over(in_group.orderBy("_part")) - F.col("_n")).alias("_before"))
    return placed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (partition == F.col("_part"))).select(
        *df.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("position"), "size")


def _joined(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _runs(nodes: DataFrame) -> DataFrame:
    """(group, position, run) one level up from ``nodes`` (group, position, digest): the digests of each run."""
    return nodes.groupBy("group", F.floor(F.col("position") / ARITY).alias("position")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda c: c["digest"]).alias("run"))


def _with_path(nodes: DataFrame, step: Steps) -> tuple[DataFrame, DataFrame]:
    """(``nodes`` with ``path``, tops): the runs each node passes on its way up, and the last digest of each group.

    ``nodes``: (group, position, digest), positions from 0. A path lists (run, slot) from below.
    """
    paths = nodes.select("group", "position", F.col("position").alias("at"), F.array().cast(
        "array<struct<run:array<string>,slot:int>>").alias("path"))
    tops = nodes.limit(0)
    while True:
        single = nodes.groupBy("group").agg(F.max("position").alias("last")).where("last = 0").select("group")
        tops = step(tops.union(nodes.join(single, "group", "left_semi")), "tree-tops")
        nodes = nodes.join(single, "group", "left_anti")
        runs = step(_runs(nodes), "tree-runs")
        if runs.isEmpty():
            return paths.select("group", "position", "path"), tops
        up = runs.select("group", F.col("position").alias("at"), "run")
        slot = F.struct("run", F.pmod("below", F.lit(ARITY)).cast("int").alias("slot"))
        paths = step(
            paths.withColumn("below", F.col("at")).withColumn("at", F.floor(F.col("at") / ARITY)).join(up, ["group", "at"], "left")
            .withColumn("path", F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat("path", F.array(slot))))
            .select("group", "position", "at", "path"), "tree-paths")
        nodes = runs.select("group", "position", _joined(F.col("run")).alias("digest"))


class Node:
    """Where a digest stands among its siblings, with the parent's hash state before it."""

    __slots__ = ("before", "right", "others")

    def __init__(self, before, run: list[str], slot: int):
        self.before = before
        self.right = "".join(run[slot + 1:]).encode()
        self.others = "".join(run[:slot]).encode() + self.right

    def fold(self, digest: str) -> str:
        """The parent's digest if this child were ``digest``."""
        state = self.before.copy()
        state.update(digest.encode() + self.right)
        return state.hexdigest()


def add_parent(run: list[str]) -> tuple[str, list[Node]]:
    """The digest of a run, and a node for each child that keeps the state before it."""
    state, nodes = hashlib.sha256(), []
    for slot, digest in enumerate(run):
        nodes.append(Node(state.copy(), run, slot))
        state.update(digest.encode())
    return state.hexdigest(), nodes


def subtree(leaves: list[str], levels: int) -> tuple[str, list[list[Node]]]:
    """The top digest ``levels`` above the leaves of a block, and each level's nodes from below."""
    tree = []
    for _ in range(levels):
        built = [add_parent(leaves[at:at + ARITY]) for at in range(0, len(leaves), ARITY)]
        tree.append([node for _, nodes in built for node in nodes])
        leaves = [digest for digest, _ in built]
    return leaves[0], tree


def levels_within(size: int) -> int:
    """Levels of a group's tree that lie within its blocks."""
    levels = 0
    while levels < BLOCK_LEVELS and size > ARITY ** levels:
        levels += 1
    return levels


def _block_top(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    top, _ = subtree(block["leaf"].tolist(), levels_within(int(block["size"].iloc[0])))
    return block[["group", "block"]].head(1).assign(digest=top)


def _fold_block(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("position")
    _, tree = subtree(block["leaf"].tolist(), levels_within(int(block["size"].iloc[0])))
    upper = [add_parent(list(step["run"]))[1][step["slot"]] for step in above["path"].iloc[0]]
    proofs, folded = [], []
    rest = b"".join(node.others for node in upper)
    # From the top down, every node's further siblings are shared by the leaves below it.
    beyond = [rest]
    for nodes in reversed(tree):
        beyond = [node.others + beyond[k // ARITY] for k, node in enumerate(nodes)]
    for k, digest in enumerate(block["claimed"]):
        proofs.append(hashlib.sha256(beyond[k] if tree else rest).hexdigest())
        at = k
        for nodes in tree:
            digest, at = nodes[at].fold(digest), at // ARITY
        for node in upper:
            digest = node.fold(digest)
        folded.append(digest)
    return block[["doc_id", "leaf"]].assign(
        subroot=above["subroot"].iloc[0], root=above["root"].iloc[0], proof_sha256=proofs, folded_root=folded)


def prove_rows(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``leaves``: (doc_id, lang, leaf, claimed), one row each, with the digest that the manifest is
    built from and the one found later. ``subroot`` is the digest of the row's language, ``root``
    that of all. ``proof_sha256`` digests the row's siblings on all levels, from the bottom up.
    ``folded_root`` is the root that the claimed digest leads to; it is ``verified`` if it is the
    root. Rows with the same doc_id are listed by their digest; a null language is a group that
    comes first. No rows give no manifest.
    """
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    with Steps() as step:
        rows = step(numbered(step(leaves.select("doc_id", "lang", "leaf", "claimed"), "leaves"), "lang", ["doc_id", "leaf"], step), "numbered-leaves")
        langs = step(numbered(rows.select("lang").distinct().withColumn("all", F.lit(0)), "all", ["lang"], step).select(
            F.col("lang").alias("_lang"), F.col("position").alias("group")), "groups")
        dealt = rows.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select(
            F.col("doc_id").cast("string").alias("doc_id"),  # as numbers, ids beside a null would lose digits in pandas
            "group", F.floor(F.col("position") / BLOCK).alias("block"), "position", "size", "leaf", "claimed")
        tops = step(dealt.groupBy("group", "block").applyInPandas(
            _block_top, "group long, block long, digest string"), "block-tops")
        in_group, subroots = _with_path(tops.withColumnRenamed("block", "position").select("group", "position", "digest"), step)
        in_all, roots = _with_path(subroots.select(
            F.lit(0).cast("long").alias("group"), F.col("group").alias("position"), "digest"), step)
        above = step(
            in_group.select("group", F.col("position").alias("block"), "path")
            .join(subroots.select("group", F.col("digest").alias("subroot")), "group")
            .join(in_all.join(roots.select("group", F.col("digest").alias("root")), "group").select(
                F.col("position").alias("group"), F.col("path").alias("further"), "root"), "group")
            .select("group", "block", F.concat("path", "further").alias("path"), "subroot", "root"), "upper-paths")
        return stored(
            dealt.groupBy("group", "block").cogroup(above.groupBy("group", "block")).applyInPandas(
                _fold_block, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
            .withColumn("doc_id", F.col("doc_id").cast(id_type)).withColumn("verified", F.col("folded_root") == F.col("root")), "proofs")

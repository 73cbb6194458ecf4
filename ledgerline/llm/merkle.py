"""Merkle tree over a set of documents, with a version of it for every changed one.

The documents of each language form a tree over their digests, and the roots of
these trees form another.  Trees are built in aligned blocks of ``2**LEVELS`` nodes: a
task reduces a block to one node, and the nodes of all blocks are the leaves of the
next, much smaller round.

The stored tree never changes.  A changed document makes a version that shares all
nodes but the ancestors of its leaf, which are computed anew.  Each document
therefore gets the steps from its leaf to the root: first those within its block,
then those of the block in the rounds above, which all documents of the block share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm import tables
from ledgerline.operators.ordering import with_position

#: Levels of the tree that are built within a block.
LEVELS = 12

#: Stands for the node itself in the text that is hashed to get its parent.
NODE = "_"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """Digest of a row: each value with its length before it, nulls as ``-``."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def nodes_by_level(block: pa.Table, height: int) -> list[list[str]]:
    """All levels of an ordered block, from its nodes to its one top node.

    In a tree that has several blocks each takes ``height`` levels, also the last, which may
    hold fewer nodes.
    """
    levels, several = [block["node"].to_pylist()], block["size"][0].as_py() > 2**height
    while len(levels[-1]) > 1 or (several and len(levels) <= height):
        last = levels[-1]
        levels.append([digest("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return levels


def top_of_block(block: pa.Table, height: int) -> pa.Table:
    block = block.sort_by("position")
    tree, position, size = (block[name][0].as_py() for name in ("tree", "position", "size"))
    (top,) = nodes_by_level(block, height)[-1]
    return pa.table({"tree": [tree], "position": [position >> height], "size": [-(-size >> height)], "node": [top]})


def steps_in_block(block: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """The nodes of a block with their steps to the root; ``above`` holds those of the block's top."""
    block = block.sort_by("position")
    levels = nodes_by_level(block, height)
    shared = above["steps"][0].as_py()

    def steps(i: int) -> Iterable[str]:
        for level in levels[:-1]:
            start = i - i % 2
            yield "".join(NODE if j == i else level[j] for j in range(start, min(start + 2, len(level))))
            i //= 2
        yield from shared

    return block.append_column("steps", pa.array([list(steps(i)) for i in range(len(block))], pa.list_(pa.string())))


def blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("position", height))


def build(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Rounds of ``tree, position, size, node``, from ``leaves`` to one node for each tree.

    Positions count from 0 within a tree and ``size`` is its number of nodes in the round.
    """
    rounds = [leaves]
    while len(rounds) == 1 or (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = rounds[-1].select("tree", "position", "size", "node")
        tops = blocks(nodes, height).applyInArrow(lambda block: top_of_block(block, height), nodes.schema)
        rounds.append(tables.stored(tops, "merkle-round"))
    return rounds


def with_steps(rounds: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """The leaves, ``rounds[0]``, with their ``steps`` to the root; ``top`` has those of each tree's last node."""
    steps = top
    for nodes in reversed(rounds[:-1]):
        schema = StructType([*nodes.schema, *top.select("steps").schema])
        both = blocks(nodes, height).cogroup(steps.groupBy("tree", "position"))
        steps = both.applyInArrow(lambda block, above: steps_in_block(block, above, height), schema)
    return steps


def ancestors(node: Column, steps: Column) -> Column:
    """The nodes that a version copies: ``node`` and, after it, each ancestor up to the root."""

    def parent(nodes: Column, step: Column) -> Column:
        text = F.replace(step, F.lit(NODE), F.element_at(nodes, -1))
        return F.concat(nodes, F.array(F.sha2(text, 256)))

    return F.aggregate(steps, F.array(node), parent)


def versions(docs: DataFrame, height: int = LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, steps, copied`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``branch``, ``leaf``, and ``now``, the leaf after a change or the same
    again.  A tree holds the leaves of a branch by ascending ``doc_id``, nulls first and ties by
    leaf; branches follow in bytewise order, null first.  ``steps`` are the texts hashed on the
    way to the root, with ``_`` for the node itself, and ``copied`` are the nodes of the row's own
    version, from its leaf to its root.  No rows give no rows.
    """
    rows = tables.stored(docs.select("branch", "doc_id", "leaf", "now"), "leaves")
    order = [F.col(x).asc_nulls_first() for x in ("branch", "doc_id", "leaf", "now")]
    placed = with_position(rows, order, "place")

    # A branch is known by the place of its first leaf, which also gives the order of branches.
    trees = placed.groupBy("branch").agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    trees = tables.stored(trees, "branches")
    leaves = placed.join(tables.broadcast_if_small(trees), placed["branch"].eqNullSafe(trees["branch"])).select(
        "tree", (F.col("place") - F.col("tree")).alias("position"), "size", F.col("leaf").alias("node"), "doc_id", "now"
    )
    rounds = build(tables.stored(leaves, "merkle-leaves"), height)

    tops = with_position(rounds[-1].select(F.col("tree").alias("of"), "node"), [F.col("of")])
    size = F.lit(trees.count()).cast("long").alias("size")
    upper = build(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("position"), size, "node", "of"), height)
    last = upper[-1].first()
    none = F.array().cast("array<string>").alias("steps")
    branches = with_steps(upper, upper[-1].select("tree", "position", none), height).select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "steps", F.col("node").alias("subroot")
    )
    branches = tables.stored(branches, "branch-steps")

    return (
        with_steps(rounds, branches.select("tree", "position", "steps"), height)
        .join(tables.broadcast_if_small(branches.select("tree", "subroot")), "tree")
        .select(
            "doc_id",
            F.col("node").alias("leaf"),
            "subroot",
            F.lit(last and last["node"]).cast("string").alias("root"),
            "steps",
            ancestors(F.col("now"), F.col("steps")).alias("copied"),
        )
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of each of the ``documents``, checked after some of them were tampered with.

    Tampering adds 1 to ``n_chars`` where 7 divides the CRC-32 of the document's id, and is
    found out by the root of the version that it makes.  A null ``n_chars`` stays null.
    """
    docs = tables.read(spark, data_dir, "documents")
    doc_id, source, lang, n_chars, text = (F.col(x) for x in ("doc_id", "source", "lang", "n_chars", "text"))
    tampered = F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 0, F.lit(False))
    proofs = versions(
        docs.select(
            lang.alias("branch"),
            "doc_id",
            leaf(doc_id, source, lang, n_chars, text).alias("leaf"),
            leaf(doc_id, source, lang, F.when(tampered, n_chars + 1).otherwise(n_chars), text).alias("now"),
        )
    )
    folded = F.element_at("copied", -1)
    siblings = F.replace(F.concat_ws("", "steps"), F.lit(NODE), F.lit(""))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )

"""A Merkle manifest of a dataset: one hash stands for every row, and short proofs tie rows to it.

Each row is hashed into a leaf.  The leaves of one tree (all rows with the same value of one
column) stand in order, and every eight neighbours are hashed into their parent until one node
is left, the tree's subroot.  The subroots are hashed into one root in the same way.

Spark builds a level by a pivot: conditional aggregates spread the children of each parent
into eight slot columns, and the parent's hash is that of the slots one after the other.
Without a child's own slot the same columns are its siblings, so the levels also give the
proofs, from the root down.  No level needs a whole tree in one place: rows are numbered
over range partitions, and a level has an eighth of the rows of the one below it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.llm.batches import sent_if_small, written
from pitboss.session import fresh_dir

FANOUT = 8
SLOTS = [f"slot{n}" for n in range(FANOUT)]
PROOF = "array<struct<left:string,right:string>>"


def hashed(text: Column) -> Column:
    """SHA-256 in lowercase hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf(values: list[Column]) -> Column:
    """The hash of a row: of each value its length in bytes, a colon and the value, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return hashed(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf leads to if it is hashed with its siblings, level by level."""
    return F.aggregate(proof, node, lambda below, siblings: hashed(F.concat(siblings["left"], below, siblings["right"])))


def proof_digest(proof: Column) -> Column:
    """One hash for all siblings of a proof, level by level, from left to right."""
    return hashed(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def _numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``place``, from 0 on in each ``tree``, and ``size``, the number of its nodes.

    The nodes are range-partitioned and sorted, so a large tree is numbered by many tasks.
    Per task and tree one row remains, from which the numbers of later tasks start.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    in_order = written(in_order.withColumn("at", F.monotonically_increasing_id()), f"{folder}/in-order")
    task = F.shiftright("at", 33)
    runs = in_order.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = written(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), f"{folder}/runs")
    numbered = in_order.withColumn("task", task).join(sent_if_small(runs), ["tree", "task"])
    return numbered.withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The slot columns of all parents, one table for each level, and the last node of each tree.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``hash``.  A tree with one node left keeps it
    while others go on, so that all end at the same level.
    """
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        slots = [F.max(F.when(F.col("place") % FANOUT == n, F.col("hash"))).alias(slot) for n, slot in enumerate(SLOTS)]
        parents = nodes.groupBy("tree", F.expr(f"place div {FANOUT}").alias("place")).agg(F.max("size").alias("size"), *slots)
        joined = F.when(F.col("size") > 1, hashed(F.concat_ws("", *SLOTS))).otherwise(F.col(SLOTS[0]))
        parents = written(parents.withColumn("hash", joined), f"{folder}/level-{len(levels)}")
        levels.append(parents)
        nodes = parents.withColumn("size", F.ceil(F.col("size") / FANOUT))
        largest = -(-largest // FANOUT)
    return levels, nodes.select("tree", "hash")


def _siblings(slot: Column) -> Column:
    """The proof of one level for the child in ``slot``: the slots before it and those after it."""
    sides = [F.concat_ws("", *(F.when(beside(slot, n), F.col(s)) for n, s in enumerate(SLOTS))) for beside in (lambda a, n: a > n, lambda a, n: a < n)]
    level = F.array(F.struct(sides[0].alias("left"), sides[1].alias("right")))
    return F.when(F.col("size") > 1, level).otherwise(F.array().cast(PROOF))


def _proofs(levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """The lowest parents with their slots and ``above``, the proof that continues theirs.

    ``known`` has ``tree``, ``above`` and further columns of every last node, which all nodes
    below it get as well.
    """
    known = known.withColumn("place", F.lit(0).cast("long"))
    for parents in reversed(levels[1:]):
        rows = parents.drop("hash").join(known, ["tree", "place"])
        others = [c for c in known.columns if c not in ("place", "above")]
        children = rows.select("*", F.posexplode(F.array_compact(F.array(*SLOTS))).alias("slot", "child"))
        known = children.select(
            *others, (F.col("place") * FANOUT + F.col("slot")).alias("place"), F.concat(_siblings(F.col("slot")), "above").alias("above")
        )
    return levels[0].drop("hash").join(known, ["tree", "place"]) if levels else known


def _with_proofs(nodes: DataFrame, levels: list[DataFrame], known: DataFrame) -> DataFrame:
    """The nodes with ``proof`` and the further columns of ``known``."""
    if not levels:  # every tree is a single node
        return nodes.drop("size", "place").join(known, "tree").withColumnRenamed("above", "proof")
    slot = F.col("place") % FANOUT
    lowest = _proofs(levels, known).withColumnRenamed("place", "parent")
    rows = nodes.drop("size").withColumn("parent", F.expr(f"place div {FANOUT}")).join(lowest, ["tree", "parent"])
    return rows.withColumn("proof", F.concat(_siblings(slot), "above")).drop("parent", "place", "size", "above", *SLOTS)


def prove(docs: DataFrame, columns: list[str], tree: str = "lang", order: str = "doc_id", shown: dict[str, str] | None = None, folder: str | None = None) -> DataFrame:
    """Every row with its leaf, the hashes above it and its proof, checked against the row as shown.

    ``columns`` make up the leaf, in this order; rows with the same value of ``tree`` form one
    tree, in ascending ``order``.  ``shown`` names, for some of the columns, another column that
    holds the value to be checked; by default rows are checked as they are.  Returns ``order``,
    ``leaf``, ``subroot``, ``root``, ``proof`` (left and right siblings of each level),
    ``folded_root``, the root that the row as shown leads to, and ``verified``, whether it is the root.

    Nulls come first in both columns and are values of their own; rows that agree in ``order``
    stand in the order of their leaves, and repeated rows are separate leaves.  An empty table has no rows
    and no root.  The tables of all levels are written to ``folder``, a new one by default.
    """
    folder = folder or fresh_dir(docs.sparkSession, "manifest")
    shown = shown or {}
    changed = reduce(or_, (~F.col(c).eqNullSafe(F.col(other)) for c, other in shown.items()), F.lit(False))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("id"),
        leaf([F.col(c) for c in columns]).alias("hash"),
        F.when(changed, leaf([F.col(shown.get(c, c)) for c in columns])).alias("shown"),
    )
    rows = _numbered(written(leaves, f"{folder}/leaves"), ["id", "hash"], f"{folder}/rows")
    levels, subroots = _levels(rows, f"{folder}/trees")

    # The subroots are the leaves of one more tree.
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    tops = _numbered(tops, ["name"], f"{folder}/subroots")
    top_levels, root = _levels(tops, f"{folder}/top")
    start = root.select("tree", F.col("hash").alias("root"), F.array().cast(PROOF).alias("above"))
    known = _with_proofs(tops, top_levels, start).select(F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("proof").alias("above"))
    known = written(known, f"{folder}/subroot-proofs")

    proven = _with_proofs(rows, levels, known).withColumn("folded_root", fold(F.coalesce("shown", "hash"), F.col("proof")))
    return proven.select(
        F.col("id").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

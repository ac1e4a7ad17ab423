"""Conversations that begin alike, as a trie of their turns.

A node stands for one sequence of first turns; the conversations that begin with it
are its members. What a model computes for a shared beginning can be kept and used
again, so the trie tells how much each beginning saves.

Sums over subtrees come from an Euler tour: every node has an arc that enters it and
one that leaves it, linked in the order in which a walk around the trie takes them. The
linked list is ranked by many tasks, however deep the trie is; a subtree's total is then
the difference of two running sums, at the arcs that leave and enter its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.common import saved
from plinth.llm.tour import places, running_sums
from plinth.operators.ranking import numbered

#: Rows that are handled together at most, as a power of two: turns of one conversation, children of one node.
BLOCK_BITS = 12
KEY = ["k1", "k2"]


def _block(c: str) -> Column:
    return F.shiftright(c, BLOCK_BITS)


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, k1, k2, own1, own2, bytes)``: each turn with a key for all turns up to it.

    A turn's own key is a hash of its depth, role and text; the key of a sequence
    joins those of its turns by exclusive or. Turns are numbered over all conversations
    and handled in blocks, so a very long conversation is shared by many tasks.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"))
    rows = numbered(said, ["conv_id", F.col("turn").asc_nulls_first(), "h1", "h2"], "at").withColumn("block", _block("at"))
    piece = ["conv_id", "block"]
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = rows.groupBy(*piece).agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        *piece, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    rows = rows.join(shift, piece).withColumn("depth", F.col("at") + F.col("shift")).withColumns({
        "own1": F.xxhash64("depth", "h1", "h2"), "own2": F.xxhash64("h2", "h1", "depth")})
    rows = saved(rows.select(*piece, "depth", "own1", "own2", "bytes"), "turns")
    joined = lambda c, w: F.coalesce(F.bit_xor(c).over(w), F.lit(0))
    before = rows.groupBy(*piece).agg(F.bit_xor("own1").alias("b1"), F.bit_xor("own2").alias("b2")).select(
        *piece, joined("b1", earlier).alias("b1"), joined("b2", earlier).alias("b2"))
    within = Window.partitionBy(*piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({"k1": joined("own1", within), "k2": joined("own2", within)}).join(before, piece).select(
        "conv_id", "depth", F.col("k1").bitwiseXOR(F.col("b1")).alias("k1"), F.col("k2").bitwiseXOR(F.col("b2")).alias("k2"),
        "own1", "own2", "bytes")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each key; the rows of a key follow each other."""
    at, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"k1": at[0], "k2": at[1], "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(batch[c].to_pylist() for c in ("k1", "k2", "ids"))):
            if (k1, k2) == at:
                digest.update(b",")
            else:
                if at:
                    done.append(row())
                at, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield from done
    if at:
        yield row()


def _tour(nodes: DataFrame) -> DataFrame:
    """``(id, next)``: node ``n`` is entered by arc ``2 n`` and left by arc ``2 n + 1``.

    Children of a node have consecutive numbers, ``first`` to ``last``.
    """
    enters, leaves = F.col("node") * 2, F.col("node") * 2 + 1
    down = nodes.select(enters.alias("id"), F.coalesce(F.col("first") * 2, leaves).alias("next"))
    parents = nodes.filter("last IS NOT NULL").select(F.col("last").alias("node"), F.col("node").alias("parent"))
    up = nodes.select("node").join(parents, "node", "left").select(
        leaves.alias("id"), F.when(F.col("node") > 0, F.coalesce(F.col("parent") * 2 + 1, enters + 2)).alias("next"))
    return down.union(up)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from the root without a turn.

    ``turns`` needs ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name more conversations by ``conv_id``, also such without turns.
    Returns for each node: ``conv_id``, its smallest member; ``depth``; the parent's
    smallest member ``parent_conv_id`` (NULL for the root); the numbers of members
    ``n_convs``, of children ``n_children`` and of childless nodes below or at it,
    ``n_leaves``; ``saved_bytes``, what it and the nodes below save if each member
    but one takes the node's last text from another; and ``ends_sha256``, a checksum of
    the comma-joined, ascending ids of the members that end here.

    Turns follow each other by ``turn``, NULL first; turns with equal numbers stay in an
    order fixed by role and text, and repeated rows count as turns of their own. NULL roles and
    texts are empty. Rows without a ``conv_id`` are left out. Empty tables give no rows.
    """
    steps = saved(_prefixes(turns), "prefixes")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "own1", "own2")]
    known = turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ends = saved(steps.select("conv_id", "depth", "own1", "own2")
                 .union(known.filter("conv_id IS NOT NULL").select("conv_id", *nothing).distinct())
                 .groupBy("conv_id").agg(F.bit_xor("own1").alias("k1"), F.bit_xor("own2").alias("k2")), "ends")
    checksums = (ends.groupBy(*KEY, _block("conv_id").alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
                 .repartition(*KEY).sortWithinPartitions(*KEY, "block").mapInArrow(_checksums, "k1 long, k2 long, ends_sha256 string"))

    shared = steps.groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min(F.col("k1").bitwiseXOR(F.col("own1"))).alias("p1"), F.min(F.col("k2").bitwiseXOR(F.col("own2"))).alias("p2"))
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), "conv_id", "n_convs", zero.alias("bytes"),
        F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"))
    nodes = numbered(shared.union(root), ["p1", "p2", "conv_id"], "node", start=0)
    children = nodes.filter("p1 IS NOT NULL").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, KEY, "left"), "nodes")
    if nodes.isEmpty():
        return nodes.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                            F.col("node").alias("n_leaves"), F.col("bytes").alias("saved_bytes"), F.lit("").alias("ends_sha256"))

    marks = nodes.select("node", F.col("first").isNull().cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))
    entering = F.col("id") % 2 == 0
    arcs = places(_tour(nodes)).withColumn("node", F.floor(F.col("id") / 2).cast("long")).join(marks, "node")
    sums = ["n_leaves", "saved_bytes"]
    arcs = running_sums(arcs.withColumns({c: F.when(entering, F.col(c)).otherwise(0) for c in sums}), "place", sums)
    # The sum at the arc that enters a node includes the node's own mark, which is added again.
    subtrees = arcs.groupBy("node").agg(*[F.sum(F.when(entering, -F.col(c)).otherwise(F.col(c))).alias(f"_{c}") for c in sums])
    totals = subtrees.join(marks, "node").select("node", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums])

    # A node with very many children meets them in blocks.
    block = F.explode(F.sequence(_block("first"), _block("last"))).alias("block")
    parents = nodes.filter("first IS NOT NULL").select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), block, F.col("conv_id").alias("parent_conv_id"))
    return (nodes.withColumn("block", _block("node")).join(parents, ["p1", "p2", "block"], "left").join(totals, "node")
            .join(checksums, KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), *sums,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))

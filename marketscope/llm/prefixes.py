"""Prefix tree of conversations: which first turns are shared, by how many, and what sharing them saves.

Each turn has a position and an id made from its role and text. Positions are
dealt to blocks of ``BLOCK`` columns; one SQL ROLLUP over the columns of a block
aggregates all its prefixes at once. Longer conversations continue in further
blocks, keyed by the node at which the block before ended, so the number of
steps does not grow with their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.storage import stored

#: Turns per ROLLUP.
BLOCK = 4
_TURNS = [f"t{j}" for j in range(1, BLOCK + 1)]


class PrefixTree(NamedTuple):
    """``nodes``: one row per distinct prefix; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all prefixes of ``turns`` (conv_id, turn, role, text; further columns are ignored).

    A node is a sequence of first turns, equal in role and text; its members are
    the conversations that start with it. Columns of ``nodes``: node and parent
    (keys made from the turns; the root has no parent), conv_id (smallest
    member), parent_conv_id, depth, n_convs (members), n_children, n_leaves
    (childless nodes in the subtree, itself included) and saved_bytes (UTF-8
    bytes of text that need not be stored or read again when the subtree's
    turns are kept once). Columns of ``ends``: node, conv_id.

    Turns are ordered by ``turn``, null first, equal numbers by their content.
    A null role or text counts as empty, rows without conv_id are left out, and
    repeated rows are turns of their own. ``conversations`` may name further
    conv_ids, which have no turns and are members of the root only. Without any
    conversation both tables are empty.
    """
    blocks = stored(_blocks(turns, conversations), "conversation-blocks")
    nodes = stored(_nodes(blocks, _owners(blocks)), "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "conv_id", "parent_conv_id", "depth", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes")
    return PrefixTree(whole, blocks.where("last").select(F.col("stop").alias("node"), "conv_id"))


def _step(place: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a place adds to a node's key: two hashes, so that keys have 128 bits."""
    return F.xxhash64(F.lit(1), place, turn), F.xxhash64(F.lit(2), place, turn)


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and block of turns, at least one per conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", content.alias("id"), F.octet_length(text).cast("long").alias("bytes"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    starts = ids.where("conv_id is not null").distinct().select(  # place 0 of every conversation: the root
        "conv_id", F.lit(0).alias("real"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(None).cast("binary").alias("id"), F.lit(0).cast("long").alias("bytes"))

    order = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "id")
    so_far, all_turns = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    rows = rows.unionByName(starts).withColumns({
        "place": F.row_number().over(order) - 1, "length": F.count(F.lit(1)).over(all_turns) - 1,
        "total_bytes": F.sum("bytes").over(all_turns)})
    a, b = _step(F.col("place"), F.col("id"))
    rows = rows.withColumns({
        "node": F.struct(F.bit_xor(a).over(so_far).alias("a"), F.bit_xor(b).over(so_far).alias("b")),
        "bytes_so_far": F.sum("bytes").over(so_far)})
    rows = rows.withColumn("before", F.lag(F.struct("node", "bytes_so_far")).over(order))

    block = F.floor(F.greatest(F.col("place") - 1, F.lit(0)) / BLOCK).cast("int")
    column = F.col("place") - F.col("block") * BLOCK
    start = F.when(column == 0, F.struct("node", "bytes_so_far")).when(column == 1, F.col("before"))
    return (rows.withColumn("block", block).groupBy("conv_id", "block").agg(
        F.max(start).alias("start"),
        *[F.max(F.when(column == j, F.struct("id", "bytes"))).alias(t) for j, t in enumerate(_TURNS, 1)],
        F.max("length").alias("length"), F.max("total_bytes").alias("total_bytes"),
        F.max(F.struct("place", "node")).alias("stop"))
        .withColumn("last", F.col("stop.place") == F.col("length")).withColumn("stop", F.col("stop.node")))


def _roll_up(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` of the members of every node, with its place in the tree."""
    turns = ", ".join(_TURNS)
    rolled = blocks.sparkSession.sql(
        f"select block, start, {turns}, {BLOCK} - bit_count(grouping_id()) as level, {measures}"
        f" from {{blocks}} group by block, start, rollup({turns})", blocks=blocks)
    last = F.get(F.array(*_TURNS), F.col("level") - 1)
    # A block's own start is the last node of the block before, except for the root.
    return (rolled.withColumn("turn", last).where("turn is not null or (level = 0 and block = 0)")
            .withColumn("depth", F.col("block") * BLOCK + F.col("level")))


def _owners(blocks: DataFrame) -> DataFrame:
    """What each conversation owns, as the smallest member of the last nodes on its way.

    The nodes it doesn't own are the first ones; ``shared_bytes`` later sums their texts.
    """
    nodes = _roll_up(blocks, "min(conv_id) as conv_id, max(length) as longest")
    return nodes.groupBy("conv_id").agg(
        F.sum(F.coalesce("turn.bytes", F.lit(0))).alias("own_bytes"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf"))


def _nodes(blocks: DataFrame, owners: DataFrame) -> DataFrame:
    """All nodes with the sums over their subtrees.

    Every node of a subtree is owned by one of the members, so sums over nodes are
    sums over members. A subtree's texts, once per member, less its texts, once per
    node, are the members' shared texts less those above the subtree.
    """
    rows = blocks.join(owners, "conv_id", "left").withColumns({
        "shared_bytes": F.col("total_bytes") - F.coalesce("own_bytes", F.lit(0)),
        "leaf": F.coalesce("leaf", F.lit(0))})
    nodes = _roll_up(rows, "min(conv_id) as conv_id, count(*) as n_convs, sum(leaf) as n_leaves,"
                           " sum(shared_bytes) - min_by(shared_bytes, conv_id) as others_shared")
    key = [F.col("start.node.a"), F.col("start.node.b")]
    above = F.col("start.bytes_so_far")
    parent = key
    for j, name in enumerate(_TURNS, 1):
        inside, place = F.col("level") >= j, F.col("block") * BLOCK + j
        parent = [F.when(inside, k).otherwise(p) for k, p in zip(key, parent)]
        key = [F.when(inside, k.bitwiseXOR(s)).otherwise(k) for k, s in zip(key, _step(place, F.col(f"{name}.id")))]
        above = above + F.when(F.col("level") > j, F.col(f"{name}.bytes")).otherwise(0)
    pair = lambda columns: F.struct(columns[0].alias("a"), columns[1].alias("b"))
    return nodes.select(pair(key).alias("node"), F.when(F.col("depth") > 0, pair(parent)).alias("parent"), "conv_id",
                        F.col("depth").cast("long").alias("depth"), "n_convs", "n_leaves",
                        (F.col("others_shared") - (F.col("n_convs") - 1) * above).alias("saved_bytes"))

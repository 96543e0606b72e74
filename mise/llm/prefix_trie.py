"""The trie of all conversations: which beginnings they share, and how much text a shared prefix saves.

Sequences are cut at half their depth, again and again.  Each cut prefix is named by a digest, which makes the
upper half one trie and everything that follows a cut prefix a forest of its own, below that name.  All
tries of one height are built in the same Spark job, from the lowest halves up, so that a conversation of n
turns takes log n jobs instead of n.  Totals are grafted the same way: the total of each lower forest is
added to the nodes above its cut.

Everything is a table of (conversation, depth).  A node is known by its smallest conversation and its depth,
and only that conversation carries the node's own amount, so that nothing is counted twice.  No
conversation and no group of equal ones ever meets in one row or task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.llm.common import materialize

#: Range of conversation ids that are joined to one piece of text before they are hashed.
IDS_PER_PIECE = 10_000


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``position`` (from 0, by ``order``) and ``size`` within their ``group``.

    Rows are sorted over all tasks and counted from where their group begins, so that one group may
    hold most of the table.
    """
    columns = [F.col(group), *order]
    spread = rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
    placed = materialize(spread.sortWithinPartitions(*columns).withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    whole = Window.partitionBy(group)
    pieces = (placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .withColumn("_before", F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")).withColumn("size", F.sum("_n").over(whole)))
    return (placed.join(pieces, [group, "_task"])
            .withColumn("position", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_row", "_task", "_first", "_n", "_before"))


def _digest(*parts: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _halves(height: int) -> tuple[Column, Column]:
    """Which tries of twice ``height`` a row belongs to, and its depth within it."""
    depth = F.col("depth")
    return (depth - depth % (2 * height)).alias("block"), depth % (2 * height)


def _name_prefixes(rows: DataFrame, deepest: int) -> DataFrame:
    """Turn the digest of each row's own turn into a name of the whole prefix that ends there."""
    height = 1
    while height <= deepest:
        block, within = _halves(height)
        cuts = rows.where(within == height - 1).select("conv", block, F.col("name").alias("cut"))
        below = (rows.where(within >= height).withColumn("block", block).join(cuts, ["conv", "block"])
                 .withColumn("name", _digest("cut", "name")).select(rows.columns))
        rows = materialize(rows.where(within < height).union(below), "named-prefixes")
        height *= 2
    return rows


def _graft_totals(rows: DataFrame, deepest: int) -> DataFrame:
    """Add to each row the amounts of all deeper rows of its conversation."""
    height = 1
    while height <= deepest:
        block, within = _halves(height)
        forests = rows.where(within == height).select("conv", block, F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        continued = (within < height) & (block + height <= F.col("last"))
        above = (rows.where(continued).withColumn("block", block).join(forests, ["conv", "block"])
                 .withColumns({"leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")})
                 .select(rows.columns))
        rows = materialize(rows.where(~continued).union(above), "grafted-totals")
        height *= 2
    return rows


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which arrive in order."""
    node, digest = None, hashlib.sha256()
    done = lambda: pa.RecordBatch.from_arrays([pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([digest.hexdigest()])],
                                              ["conv_id", "depth", "ends_sha256"])
    for batch in batches:
        for conv_id, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (conv_id, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield done()
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield done()


def _ends(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): digest of the ids of the conversations that end at a node, ascending."""
    piece = (F.col("conv") - F.pmod("conv", F.lit(IDS_PER_PIECE))).alias("piece")
    pieces = (members.where("depth = last").groupBy("first", "depth", piece)
              .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")))
    return (pieces.repartition("first", "depth").sortWithinPartitions("first", "depth", "piece").select("first", "depth", "ids")
            .mapInArrow(_id_digests, "conv_id long, depth long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) to whole conversations.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, null first; equal numbers by
    role and then by a digest of the text, and repeated rows count as several turns.  A null role or text is
    the same as an empty one.  Rows without a conv_id belong to no conversation.  ``conversations``
    may list further conv_ids, to count conversations that have no turns.  Without any conversation there
    are no nodes.

    Returns conv_id (the smallest conversation that begins like this), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_chars (of the node and all below: the text that needs no second computation if each
    shared beginning is kept), and ends_sha256 (of the comma-joined ids of the conversations that end here).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = _digest(F.length(role).cast("string"), F.lit(":"), role, text)
    own = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn"), role.alias("role"), named.alias("name"), F.length(text).cast("long").alias("chars"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("name")]
    steps = numbered(own, "conv", order).select("conv", (F.col("position") + 1).alias("depth"), F.col("size").alias("last"), "name", "chars")
    known = steps.where("depth = 1").select("conv", "last")
    if conversations is not None:
        more = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv"), F.lit(0).cast("long").alias("last"))
        known = known.union(more).groupBy("conv").agg(F.max("last").alias("last"))
    tops = known.select("conv", F.lit(0).cast("long").alias("depth"), "last", F.unhex(F.lit("00")).alias("name"), F.lit(0).cast("long").alias("chars"))
    rows = materialize(steps.union(tops), "conversation-steps")
    deepest = rows.agg(F.max("last")).first()[0] or 0

    rows = _name_prefixes(rows, deepest)
    nodes = rows.groupBy("name").agg(F.min("conv").alias("first"), F.count("*").alias("n_convs"))
    members = materialize(rows.join(nodes, "name").drop("name"), "node-members")

    nodes = members.where("conv = first")
    parents = members.select("conv", (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent"))
    nodes = materialize(nodes.join(parents, ["conv", "depth"], "left"), "nodes")
    children = (nodes.where("parent is not null").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = materialize(nodes.join(children, ["conv", "depth"], "left").fillna(0, ["n_children"]), "nodes-with-children")

    amounts = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    carried = members.select("conv", "depth", "last", "first").join(amounts, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
    totals = (_graft_totals(materialize(carried, "own-amounts"), deepest).groupBy(F.col("first").alias("conv_id"), "depth")
              .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars")))
    return (nodes.select(F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children")
            .join(totals, ["conv_id", "depth"]).join(_ends(members), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))

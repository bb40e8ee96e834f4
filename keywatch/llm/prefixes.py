"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keywatch.llm.tables import RunTables

NO_MEMBERS = hashlib.sha256().hexdigest()


def digest(*parts: Column) -> Column:
    """16 bytes that stand for the concatenated parts."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, mark, size): place, digest and text length of each turn of a conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = digest(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary"))
    marked = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", mark.alias("mark"), F.length(text).cast("long").alias("size")
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "mark")
    return marked.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), "mark", "size")


def cut_blocks(tables: RunTables, turns: DataFrame, levels: int) -> list[DataFrame]:
    """(conv_id, block, mark) of every whole block of 1, 2, 4 ... turns, one table a block size."""
    blocks = [turns.select("conv_id", (F.col("depth") - 1).alias("block"), "mark")]
    for _ in range(1, levels):
        left, right = (F.max(F.when(F.col("block") % 2 == side, F.col("mark"))) for side in (0, 1))
        pairs = blocks[-1].groupBy("conv_id", F.shiftright("block", 1).alias("half")).agg(left.alias("left"), right.alias("right"))
        pairs = pairs.where("left IS NOT NULL AND right IS NOT NULL")
        blocks.append(tables.write(pairs.select("conv_id", F.col("half").alias("block"), digest("left", "right").alias("mark"))))
    return blocks


def prefix_names(tables: RunTables, conv_ids: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """(conv_id, depth, name) of every prefix of every conversation; equal prefixes have equal names.

    All sequences are cut at half their depth, and the part above the cut gets
    a name. The parts above and the parts below, which hang from those names,
    are cut in the same way, all at once, until every depth has a name.
    """
    names = [tables.write(conv_ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(b"").alias("name")))]
    for level in reversed(range(len(blocks))):
        above = reduce(DataFrame.union, names).withColumn("block", F.shiftright("depth", level))
        cut = above.join(blocks[level], ["conv_id", "block"])
        names.append(tables.write(cut.select("conv_id", F.col("depth") + (1 << level), digest("name", "mark").alias("name"))))
    return reduce(DataFrame.union, names)


def graft_totals(tables: RunTables, values: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Sums of ``values(conv_id, depth, leaves, saved)`` over the subtree of each node.

    Totals first cover single depths, then trees of 2, 4 ... depths: what the
    lower trees sum up to at their roots is added to all nodes above in the
    upper tree. ``paths(conv_id, depth, node)`` tells which nodes those are.
    """
    for level in range(levels):
        at = F.shiftright("depth", level)
        roots = values.where(F.col("depth") % (2 << level) == 1 << level)
        roots = roots.select("conv_id", (at - 1).alias("block"), "leaves", "saved")
        upper = paths.select("conv_id", at.alias("block"), "depth", "node").join(roots, ["conv_id", "block"])
        grafts = upper.select(F.col("node").alias("conv_id"), "depth", "leaves", "saved")
        values = values.union(grafts).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        values = tables.write(values)
    return values


def joined_hashes(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) from ``ends(conv_id, depth, member)``: SHA-256 of the members, ascending, comma-joined.

    Members are joined in parallel by ranges of ids; the task that hashes a
    node reads the joined pieces one after another and holds none of them.
    """
    pieces = ends.groupBy("conv_id", "depth", F.shiftright("member", 14).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("members")
    )

    def hashes(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in rows:
            found = []
            for conv_id, depth, members in zip(*(batch[name].to_pylist() for name in ("conv_id", "depth", "members"))):
                if (conv_id, depth) == current:
                    state.update(b",")
                else:
                    found += [(*current, state.hexdigest())] if current else []
                    current, state = (conv_id, depth), hashlib.sha256()
                state.update(members.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(HASHED.names, row)) for row in found], HASHED)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(HASHED.names, (*current, state.hexdigest())))], HASHED)

    dealt = pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return dealt.mapInArrow(hashes, "conv_id long, depth long, ends_sha256 string")


HASHED = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns(conv_id, turn, role, text, ...)``.

    A node stands for the first ``depth`` turns (role and text) of its
    members, the root for none. It is named by its smallest member and has
    conv_id, depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (nodes without children in its subtree, itself
    included), saved_tokens (characters that a cache of shared openings saves
    in its subtree) and ends_sha256 (hash of the ids of members that end here).

    Turns go by ``turn``, nulls first; equal numbers go by their content.
    Null roles and texts are empty. Turns without a conv_id are left out.
    ``conv_ids(conv_id)`` may add conversations without turns. No
    conversation, no row. Other columns are ignored.
    """
    tables = RunTables(turns.sparkSession, "prefixes")
    turns = tables.write(numbered_turns(turns))
    lengths = turns.select("conv_id", "depth")
    if conv_ids is not None:
        lengths = lengths.union(conv_ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).cast("long")))
    lengths = tables.write(lengths.groupBy("conv_id").agg(F.max("depth").alias("depth")))
    levels = int(lengths.agg(F.max("depth")).first()[0] or 0).bit_length()
    names = prefix_names(tables, lengths, cut_blocks(tables, turns, levels) if levels else [])

    nodes = tables.write(names.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs")))
    named = names.join(nodes.select("depth", "name", "node"), ["depth", "name"])
    first_members = nodes.select(F.col("node").alias("conv_id")).distinct()
    paths = tables.write(named.join(first_members, "conv_id", "left_semi").select("conv_id", "depth", "node"))
    ends = named.join(lengths, ["conv_id", "depth"]).select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))

    nodes = nodes.select(F.col("node").alias("conv_id"), "depth", "n_convs")
    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    nodes = tables.write(nodes.join(parents, ["conv_id", "depth"], "left"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["conv_id", "depth"], "left")
    nodes = tables.write(nodes.join(turns.select("conv_id", "depth", "size"), ["conv_id", "depth"], "left").fillna(0, ["n_children", "size"]))

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    values = nodes.select("conv_id", "depth", leaf.alias("leaves"), saved.alias("saved"))
    totals = graft_totals(tables, values, paths, levels)
    result = nodes.join(totals, ["conv_id", "depth"]).join(joined_hashes(ends), ["conv_id", "depth"], "left")
    return result.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )

"""A manifest of a dataset: one hash tree over its rows, which shows whether a row is still what it was.

Rows are leaves, ordered within groups (a language, say). A parent hashes the
digests of two children, and keeps a copy of the hash state that each child
found before it. A changed leaf is then folded up to the root by resuming those
states with the replacement and the siblings to its right; nothing to its left
is hashed again.

Trees are cut into blocks of 1024 neighbours. A task works on a block, and the
blocks' tops are the leaves of the next, much smaller round, so no task holds a
whole tree. Of the nodes above its block a row needs only the siblings; their
hash states are formed once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType
from pyspark.sql.window import Window

from pluvio.session import BROADCAST_HEADER_ROW_LIMIT, BROADCAST_ROW_LIMIT, broadcast_if_small, checkpoint

BLOCK_LEVELS = 10  # levels of a tree in a block
_ROW = "leaf string, subroot string, root string, proof_sha256 string, folded_root string"
_SIBLINGS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no two rows read the same; null is ``-``."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _grow(digests: list[bytes], size: int, height: int) -> tuple[list[list[bytes]], list[list]]:
    """The levels of a block from its leaves up, and for each node the hash state before it in its parent.

    ``size`` is the number of leaves in the whole tree: a block that is one of
    several rises by ``height`` levels, the only one until a single node is left.
    """
    levels, states = [digests], []
    while len(levels) <= height if size > 1 << height else len(levels[-1]) > 1:
        below, above, before = levels[-1], [], []
        for i in range(0, len(below), 2):
            state = sha256()
            for child in below[i : i + 2]:
                before.append(state.copy())
                state.update(child)
            above.append(state.hexdigest().encode())
        levels.append(above)
        states.append(before)
    return levels, states


def _beside(level: list[bytes], at: int) -> tuple[bytes, bytes]:
    """The siblings to the left and to the right of a node; empty where there is none."""
    return (level[at - 1], b"") if at % 2 else (b"", level[at + 1] if at + 1 < len(level) else b"")


def _digests(block: pa.Scalar) -> list[bytes]:
    return [digest.encode() for digest in block.as_py()]


@F.arrow_udf(StringType())
def _top(blocks: pa.Array, sizes: pa.Array, heights: pa.Array) -> pa.Array:
    grown = [_grow(_digests(b), *rest)[0] for b, *rest in zip(blocks, sizes.to_pylist(), heights.to_pylist(), strict=True)]
    return pa.array([levels[-1][0].decode() for levels in grown], pa.string())


@F.arrow_udf(ArrayType(_SIBLINGS))
def _siblings(blocks: pa.Array, sizes: pa.Array, heights: pa.Array) -> pa.Array:
    """For each member of a block its siblings, level by level."""
    found = []
    for block, *rest in zip(blocks, sizes.to_pylist(), heights.to_pylist(), strict=True):
        levels, _ = _grow(_digests(block), *rest)
        beside = [[_beside(level, i >> up) for up, level in enumerate(levels[:-1])] for i in range(len(levels[0]))]
        found.append([[{"left": a.decode(), "right": b.decode()} for a, b in steps] for steps in beside])
    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    return pa.array(found, pa.list_(pa.list_(step)))


def _number(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``at``, their place in their tree from 0, and ``size``, the nodes of that tree.

    Rows are sorted in ranges; only the first row number and the count of each
    tree in each range are looked at together.
    """
    keys = ["tree", *order]
    rows = checkpoint(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33).alias("part")
    counts = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    shifts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = rows.withColumn("part", part).join(broadcast_if_small(shifts, BROADCAST_ROW_LIMIT), ["tree", "part"])
    return joined.withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _blocks(nodes: DataFrame, height: int, *carried: str) -> DataFrame:
    """(tree, size, block, members, top): neighbours together, in order."""
    members = F.array_sort(F.collect_list(F.struct("at", "digest", *carried))).alias("members")
    blocks = nodes.groupBy("tree", "size", F.shiftright("at", height).alias("block")).agg(members)
    return checkpoint(blocks.withColumn("top", _top("members.digest", "size", F.lit(height))))


def _tops(blocks: DataFrame, height: int) -> DataFrame:
    """The tops of the blocks as the nodes of smaller trees."""
    return blocks.select("tree", F.ceil(F.col("size") / (1 << height)).alias("size"), F.col("block").alias("at"), F.col("top").alias("digest"))


def _ways_up(nodes: DataFrame, height: int) -> DataFrame:
    """(tree, at, top, above): for each node the root of its tree and the siblings on the way there."""
    blocks = _blocks(nodes, height)
    each = blocks.withColumn("steps", _siblings("members.digest", "size", F.lit(height))).select(
        "tree", "block", "top", F.explode(F.arrays_zip(F.col("members.at").alias("at"), F.col("steps").alias("above"))).alias("m")
    ).select("tree", "block", "top", "m.at", "m.above")
    if blocks.where(F.col("size") > 1 << height).isEmpty():
        return each.drop("block")
    higher = _ways_up(_tops(blocks, height), height).select("tree", F.col("at").alias("block"), F.col("top").alias("root"), F.col("above").alias("rest"))
    joined = each.join(broadcast_if_small(higher, BROADCAST_HEADER_ROW_LIMIT), ["tree", "block"])
    return joined.select("tree", "at", F.col("root").alias("top"), F.concat("above", "rest").alias("above"))


def _fold(height: int):
    """Fold the presented digest of every member of a block up to the root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels, states = _grow([m["digest"].encode() for m in block["members"]], block["size"], height)
                higher = [(sha256(s["left"].encode()), s["right"].encode(), (s["left"] + s["right"]).encode()) for s in block["above"]]
                rows = []
                for i, member in enumerate(block["members"]):
                    digest, proof = (member["presented"] or member["digest"]).encode(), sha256()
                    steps = [(states[up][i >> up], *_beside(levels[up], i >> up)) for up in range(len(states))]
                    for before, right, others in [(s, b, a + b) for s, a, b in steps] + higher:
                        state = before.copy()
                        state.update(digest + right)
                        digest = state.hexdigest().encode()
                        proof.update(others)
                    rows.append((member["id"], member["digest"], block["subroot"], block["root"], proof.hexdigest(), digest.decode()))
                names = ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] + [pa.string()] * 5, strict=True)], names=names)

    return run


def check_rows(rows: DataFrame, id_column: str, group: str, recorded: Column, presented: Column, height: int = BLOCK_LEVELS) -> DataFrame:
    """Record ``rows`` in a manifest and check each row, as it is presented now, against it.

    ``recorded`` and ``presented`` are expressions for a row's digest then and
    now (see ``row_digest``). Returns one row per input row: the id, leaf (the
    recorded digest), subroot (of its group), root (of all), proof_sha256 (a
    digest of the siblings on the way up, which anyone needs to check the row),
    folded_root (the root that the presented digest leads to) and verified
    (that this is the recorded root).

    Leaves ascend by id within a group, groups by name, a null group first.
    Rows that repeat an id are leaves of their own, ordered by digest; a null id
    comes first. An empty table has no rows here. Ids are integers. Blocks have
    2 ** ``height`` rows; the digests do not depend on it.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(id_column).cast("long").alias("id"), recorded.alias("digest"), presented.alias("presented"))
    # Presented digests are kept only where they differ.
    leaves = checkpoint(leaves.withColumn("presented", F.when(F.col("presented") != F.col("digest"), F.col("presented"))))
    blocks = _blocks(_number(leaves, "id", "digest"), height, "id", "presented")
    in_group = checkpoint(_ways_up(_tops(blocks, height), height).withColumnsRenamed({"at": "block", "top": "subroot"}))
    subroots = in_group.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    groups = checkpoint(_number(subroots, "name"))
    over_groups = _ways_up(groups, height).select("at", F.col("top").alias("root"), F.col("above").alias("rest"))
    over_groups = groups.join(broadcast_if_small(over_groups, BROADCAST_HEADER_ROW_LIMIT), "at").select(F.col("name").alias("tree"), "root", "rest")
    placed = blocks.join(broadcast_if_small(in_group, BROADCAST_HEADER_ROW_LIMIT), ["tree", "block"]).join(
        broadcast_if_small(over_groups, BROADCAST_HEADER_ROW_LIMIT), "tree"
    )
    folded = placed.select("members", "size", "subroot", "root", F.concat("above", "rest").alias("above")).mapInArrow(_fold(height), f"id long, {_ROW}")
    return folded.withColumnRenamed("id", id_column).withColumn("verified", F.col("folded_root") == F.col("root"))

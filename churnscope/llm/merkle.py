"""A Merkle manifest of a table: one digest per row, combined upwards until a single root remains.

Rows are leaves, ordered by id within their group. On every level each node finds its siblings, the
other nodes of its run of `fanout`, by an equijoin of the level with itself: a node offers its digest
to the places of its run, which for pairs is its own place with the last bit flipped. The row in
slot zero of a run then emits the parent. The groups' roots are combined in the same way. Walking
back down, every leaf gathers the siblings on its path, which prove that it belongs under the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.scratch import saved, written

FANOUT = 2
#: Levels that one query joins on the way down; Spark's planning takes ever longer with more.
JOINED_LEVELS = 6


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the columns in turn: `-` for a null, else the UTF-8 length, a colon and the value."""

    def field(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _same(a: DataFrame, b: DataFrame, place: Column) -> Column:
    """Rows of `b` that stand at `place` of the group of `a`."""
    return a["group"].eqNullSafe(b["_group"]) & (place == b["_place"])


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with their place in their group, from 0, and the group's number of rows, n.

    All rows are sorted across partitions, so that no task holds a whole group. Rows that are equal
    in `order` are dealt by where they were read, and may take each other's places.
    """
    keys = ["group", *order, "_read"]
    ranged = rows.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read")
    ranged = saved(ranged.withColumns({"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    slices = ranged.groupBy("group", "_slice").agg(F.min("_row").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("_slice")) - F.col("rows")
    moves = slices.select(
        F.col("group").alias("_group"), F.col("_slice").alias("_place"), (before - F.col("first")).alias("_move"), F.sum("rows").over(group).alias("n")
    )
    return (
        ranged.join(moves, _same(ranged, moves, ranged["_slice"]))
        .withColumn("place", F.col("_row") + F.col("_move"))
        .drop("_group", "_place", "_move", "_slice", "_row")
    )


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node with the digests of its run to the left and to the right of it, joined to one text each."""
    slot = F.col("place") % fanout
    found = nodes
    for shift in range(1, fanout):
        place = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + shift) % fanout
        others = nodes.select(F.col("group").alias("_group"), place.alias("_place"), F.col("digest").alias(f"_sibling{shift}"))
        found = found.join(others, _same(found, others, found["place"]), "left").drop("_group", "_place")
    # The sibling that came with a shift stands that many slots to the left, or else wraps around from the right.
    siblings = [(shift, F.col(f"_sibling{shift}")) for shift in reversed(range(1, fanout))]
    sides = {
        "left": F.concat_ws("", *(F.when(slot >= shift, digest) for shift, digest in siblings)),
        "right": F.concat_ws("", *(F.when(slot < shift, digest) for shift, digest in siblings)),
    }
    return found.withColumns(sides).drop(*(f"_sibling{shift}" for shift in range(1, fanout)))


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """The next level. The only node of a group moves up as it is."""
    joined = F.sha2(F.concat("digest", "right"), 256)
    return level.where(F.col("place") % fanout == 0).select(
        "group",
        F.floor(F.col("place") / fanout).alias("place"),
        F.ceil(F.col("n") / fanout).alias("n"),
        F.when(F.col("n") == 1, F.col("digest")).otherwise(joined).alias("digest"),
    )


def _levels(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots, leaves first, with siblings; and the root of each group."""
    most, levels, nodes = leaves.agg(F.max("n")).first()[0] or 0, [], leaves
    while most > 1 or not levels:
        levels.append(written(_with_siblings(nodes, fanout)))
        nodes, most = _parents(levels[-1], fanout), -(-most // fanout)
    return levels, nodes


def _with_paths(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """The leaves, each with its path: the siblings' digests on both sides, from its own level upwards.

    roots: group, path (from the group's root upwards) and subroot.
    """
    above = roots.select(F.col("group").alias("_group"), F.lit(0).cast("long").alias("_place"), F.col("path").alias("_path"), "subroot")
    for at, level in enumerate(reversed(levels), 1):
        above = written(above) if at % JOINED_LEVELS == 0 else above
        step = F.array(F.struct("left", "right"))
        path = F.when(F.col("n") == 1, F.col("_path")).otherwise(F.concat(step, "_path"))
        found = level.join(above, _same(level, above, F.floor(level["place"] / fanout))).withColumn("path", path)
        above = found.select(F.col("group").alias("_group"), F.col("place").alias("_place"), F.col("path").alias("_path"), "subroot")
    return found


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def dataset_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    id_column: str = "doc_id",
    group_column: str = "lang",
    received: Column | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """The place of every row under one root, and whether a received copy of the row still belongs there.

    Returns id_column, leaf (the digest of `columns`), subroot (of the row's group), root, path (array
    of left and right: the siblings' digests, from the leaf upwards), folded_root (the root that
    follows from `received` and the path) and verified. `received` is the digest of the copy that is
    to be checked; by default it is the leaf itself.

    Rows ascend by id, nulls first, then by digest; groups by their value, nulls first. Repeated
    rows are leaves of their own. An empty table gives an empty table.
    """
    leaf = row_digest([F.col(c) for c in columns])
    leaves = rows.select(F.col(group_column).alias("group"), F.col(id_column).alias("id"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    levels, subroots = _levels(_placed(leaves, ["id", "digest"]), fanout)
    tops = subroots.select(F.lit(0).alias("group"), F.col("group").alias("name"), "digest")
    upper, roots = _levels(_placed(tops, ["name"]), fanout)
    root = roots.select("digest").first()
    start = roots.select("group", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.lit("").alias("subroot"))
    named = _with_paths(upper, start, fanout).select(F.col("name").alias("group"), "path", F.col("digest").alias("subroot"))
    found = _with_paths(levels, named, fanout).withColumn("root", F.lit(root and root[0]).cast("string"))
    found = found.withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return found.select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def proof_digest(path: Column) -> Column:
    """SHA-256 over all siblings on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)

"""Merkle manifest of a table: one digest vouches for every row, and short proofs show it.

Rows are the leaves of one tree per group, ordered by key, and the groups' roots are the leaves of a tree above
them. Two neighbouring nodes are hashed into the one above; a node without a neighbour is hashed alone.

Only every few levels are stored. A proof needs the siblings on the way from a row to the root; those on
levels that were not stored are computed again from the stored nodes below, one aligned subtree at a
time, and thrown away once the proofs have them.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.corpus import cut_lineage
from courtline.llm.positions import with_positions
from courtline.sources.files import child_folders

#: Levels from one stored level to the next; a subtree that a task computes again has at most 2 to this many leaves.
STRIDE = 10
NODE = "tree string, position long, size long, digest string"
PROOF_COLUMNS = ("key", "digest AS leaf", "subroot", "root", "siblings", "on_left")


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the columns, in lower-case hex.

    Each value goes in as its length in UTF-8 bytes, a colon and its text, null as a hyphen, so no two
    different rows give the same input.
    """
    parts = [F.coalesce(F.concat(F.octet_length(F.col(f"`{c}`").cast("string")).cast("string"), F.lit(":"),
                                 F.col(f"`{c}`").cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _above(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _levels(size: int, stride: int) -> int:
    """Levels from ``size`` nodes up to the next stored level, or to the root if that comes first."""
    return min(stride, (size - 1).bit_length())


def _subtree(nodes: pa.Table, stride: int) -> pa.Table:
    """The node of the next stored level that stands above the given ones."""
    nodes = nodes.sort_by("position")
    size = nodes["size"][0].as_py()
    digests = nodes["digest"].to_pylist()
    for _ in range(_levels(size, stride)):
        digests = _above(digests)
    return pa.table({"tree": nodes["tree"][:1], "position": [nodes["position"][0].as_py() >> stride],
                     "size": [-(-size >> stride)], "digest": digests})


def _block(stride: int) -> Column:
    return F.shiftright("position", stride).alias("block")


def _store_levels(leaves: DataFrame, folder: str, stride: int) -> DataFrame:
    """Write the leaves and every ``stride``-th level above them; return the topmost, one row per tree.

    Each level lies in a folder named by its height.
    """
    spark = leaves.sparkSession
    height = 0
    while True:
        leaves.write.parquet(f"{folder}/{height}")
        level = spark.read.parquet(f"{folder}/{height}")
        if (level.agg(F.max("size")).first()[0] or 1) == 1:
            return level
        leaves = level.select("tree", "position", "size", "digest").groupBy("tree", _block(stride)).applyInArrow(
            lambda nodes: _subtree(nodes, stride), NODE)
        height += stride


def write_manifest(df: DataFrame, folder: str, columns: Sequence[str], key: str, group: str,
                   stride: int = STRIDE) -> None:
    """Write the manifest of ``df`` to the new folder ``folder``.

    ``columns`` are those that a row's digest covers. Groups are ordered by their text, null first, and the rows of
    a group by ``key`` and then by digest, so repeated keys and rows have a fixed place. The order of the
    rows of ``df`` does not matter, nor do other columns. An empty table gives a manifest without leaves.
    """
    # An equals sign before each name leaves the empty text for the null group.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = df.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), row_digest(columns).alias("digest"))
    roots = _store_levels(with_positions(leaves, "tree", ["key", "digest"]), f"{folder}/rows", stride)
    named = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    _store_levels(with_positions(named, "tree", ["key"]), f"{folder}/groups", stride)


def _siblings(nodes: pa.Table, above: pa.Table, stride: int) -> pa.Table:
    """The nodes of one subtree with their siblings up to the root; ``above`` holds those of the subtree's top."""
    nodes, top = nodes.sort_by("position"), above.to_pylist()[0]
    levels = [nodes["digest"].to_pylist()]
    for _ in range(_levels(nodes["size"][0].as_py(), stride)):
        levels.append(_above(levels[-1]))
    siblings, on_left = [], []
    for place in range(len(nodes)):
        others = [(known, (place >> up) ^ 1) for up, known in enumerate(levels[:-1])]
        siblings.append([known[i] if i < len(known) else "" for known, i in others] + top["siblings"])
        on_left.append([bool(place >> up & 1) for up in range(len(others))] + top["on_left"])
    more = {"siblings": pa.array(siblings, pa.list_(pa.string())), "on_left": pa.array(on_left, pa.list_(pa.bool_())),
            **{name: pa.array([top[name]] * len(nodes), pa.string()) for name in ("subroot", "root")}}
    for name, values in more.items():
        nodes = nodes.append_column(name, values)
    return nodes


def _descend(leaves: DataFrame, folder: str, above: DataFrame) -> DataFrame:
    """Add the proof columns to the leaves of the trees in ``folder``; ``above`` has those of each tree's root."""
    spark = leaves.sparkSession
    known = above.withColumn("block", F.lit(0).cast("long"))
    heights = sorted(map(int, child_folders(spark, folder)), reverse=True)
    for height, next_height in zip(heights, [heights[0], *heights], strict=False):
        known = _one_down(leaves if height == 0 else spark.read.parquet(f"{folder}/{height}"), known, next_height - height)
    return known.drop("block")


def _one_down(level: DataFrame, above: DataFrame, stride: int) -> DataFrame:
    """Add the proof columns to a stored level from those of the level ``stride`` higher."""
    schema = ", ".join(f"{name} {kind}" for name, kind in level.dtypes) + (
        ", siblings array<string>, on_left array<boolean>, subroot string, root string")
    return level.groupBy("tree", _block(stride)).cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda nodes, top: _siblings(nodes, top, stride), schema).withColumn("block", F.col("position"))


def _with_proofs(spark: SparkSession, folder: str, leaves: DataFrame) -> DataFrame:
    top = max(map(int, child_folders(spark, f"{folder}/groups")))
    root = spark.read.parquet(f"{folder}/groups/{top}").select(
        "tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
        F.array().cast("array<string>").alias("siblings"), F.array().cast("array<boolean>").alias("on_left"))
    groups = _descend(spark.read.parquet(f"{folder}/groups/0"), f"{folder}/groups", root)
    return _descend(leaves, f"{folder}/rows", groups.select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "siblings", "on_left"))


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of every row of a manifest.

    Columns: ``key``; ``leaf``, the row's digest; ``subroot`` and ``root``, those of its group and of the table;
    ``siblings``, from the leaf's level upwards, empty text where a node has none; and ``on_left``, whether
    the sibling stands on the left.
    """
    return _with_proofs(spark, folder, spark.read.parquet(f"{folder}/rows/0")).selectExpr(*PROOF_COLUMNS)


def folded(leaf: Column, siblings: Column, on_left: Column) -> Column:
    """The root that a leaf digest leads to along its proof."""
    return F.aggregate(F.arrays_zip(siblings.alias("other"), on_left.alias("left")), leaf, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(step["other"], node)).otherwise(F.concat(node, step["other"])), 256))


def verify(folder: str, later: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Hold a later state of a table against its manifest.

    Returns the columns of ``proofs``, ``folded_root``, the root that the later row's digest leads to, and
    ``verified``, whether that is the manifest's root. A row that is gone has no folded root and is not verified; new
    rows have no proof and are left out. Where several later rows have a key, an unchanged one counts.
    """
    now = cut_lineage(later.select(F.col(f"`{key}`").alias("_key"), row_digest(columns).alias("_now")).distinct())
    unchanged = now.select(F.col("_key").alias("_same_key"), F.col("_now").alias("_same"))
    latest = now.groupBy("_key").agg(F.max("_now").alias("_now"))
    leaves = later.sparkSession.read.parquet(f"{folder}/rows/0")
    same = F.col("key").eqNullSafe(F.col("_same_key")) & (F.col("digest") == F.col("_same"))
    leaves = leaves.join(unchanged, same, "left")
    leaves = leaves.join(latest, F.col("key").eqNullSafe(F.col("_key")), "left").select(
        "tree", "position", "size", "digest", "key", F.coalesce("_same", "_now").alias("now"))
    folded_root = folded(F.col("now"), F.col("siblings"), F.col("on_left"))
    return _with_proofs(later.sparkSession, folder, leaves).withColumn("folded_root", folded_root).selectExpr(
        *PROOF_COLUMNS, "folded_root").withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

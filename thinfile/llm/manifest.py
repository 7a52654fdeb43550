"""Merkle manifest of a dataset: one digest for all of it, and short proofs for single rows.

The rows of each group (for example a source) are the leaves of a tree in which
every three neighbours are hashed into one node; the trees' tops, ordered by
group, are the leaves of one more tree, whose top is the root. A proof holds the
neighbours that lead from a row to the root, so whoever trusts the root can check
a row without the others.

Only every fourth level is written, as rows that each hold an aligned subtree's
lowest nodes. Proofs are made from the top down: each subtree hashes its missing
levels again from what is stored, hands the neighbours to its members and drops
the levels. So no task ever holds more than 81 nodes of a tree, however large the
group, and a lost task repeats only its subtrees.

Rows count as often as they occur; rows with equal keys are ordered by their
digests. A null key comes first, as does a null group. An empty table has no rows
and no root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.ranking import row_ranks
from thinfile.llm.text import map_values

FANOUT, KEPT_EVERY = 3, 4
SPAN = FANOUT**KEPT_EVERY


def row_digest(values: list[Column]) -> Column:
    """Hex sha256 of a row: each value with its length in bytes, a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def join_digests(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """All levels of a subtree above its lowest nodes. One that is the whole
    tree ends at its top, any other at the next level that is written."""
    found = [nodes]
    while len(found[-1]) > 1 if whole_tree else len(found) <= KEPT_EVERY:
        last = found[-1]
        found.append([join_digests(last[i : i + FANOUT]) for i in range(0, len(last), FANOUT)])
    return found


def neighbours(nodes: list[str], whole_tree: bool) -> list[list[tuple[str, str]]]:
    """For each lowest node, what stands before and after it, and then its
    parents, in their runs up to the subtree's top."""
    found = levels(nodes, whole_tree)[:-1]
    paths = []
    for place in range(len(nodes)):
        path = []
        for level in found:
            run = place - place % FANOUT
            path.append(("".join(level[run:place]), "".join(level[place + 1 : run + FANOUT])))
            place //= FANOUT
        paths.append(path)
    return paths


def _whole_tree() -> Column:
    """Only the first subtree of a tree can be all of it; a full one has one top either way."""
    return (F.col("subtree") == 0) & (F.size("members") < SPAN)


def _tops(subtrees: DataFrame) -> DataFrame:
    """One node for each stored subtree: ``tree``, ``position`` and ``digest``."""
    stored = subtrees.select("tree", F.col("subtree").alias("position"), F.col("members.digest").alias("nodes"), _whole_tree().alias("whole"))
    return map_values(stored, ["nodes", "whole"], "digest string", lambda nodes, whole: (levels(nodes, whole)[-1][0],), drop=["nodes", "whole"])


def _store(nodes: DataFrame, path: str) -> int:
    """Write every fourth level of the trees over ``nodes`` (``tree``,
    ``position``, ``digest`` and columns to carry along). Returns the number
    of levels written."""
    spark, level = nodes.sparkSession, 0
    while True:
        carried = [c for c in nodes.columns if c not in ("tree", "position")]
        subtrees = nodes.groupBy("tree", F.floor(F.col("position") / SPAN).alias("subtree")).agg(F.array_sort(F.collect_list(F.struct("position", *carried))).alias("members"))
        subtrees.write.parquet(f"{path}/{level}")
        stored = spark.read.parquet(f"{path}/{level}")
        level += 1
        if not stored.agg(F.max("subtree")).first()[0]:  # every tree has come down to one subtree
            return level
        nodes = _tops(stored)


def _proofs(spark: SparkSession, path: str, height: int, above: DataFrame) -> DataFrame:
    """Hand the proofs of the trees' tops (``tree``, ``position`` 0, ``proof``
    and more) down to the lowest nodes."""
    for level in reversed(range(height)):
        stored = spark.read.parquet(f"{path}/{level}").withColumn("whole", _whole_tree()).withColumn("nodes", F.col("members.digest"))
        paths = map_values(stored, ["nodes", "whole"], "paths array<array<struct<before: string, after: string>>>", lambda nodes, whole: (neighbours(nodes, whole),), drop=["nodes", "whole"])
        joined = paths.join(above.withColumnRenamed("position", "subtree"), ["tree", "subtree"])
        rest = [c for c in above.columns if c not in ("tree", "position", "proof")]
        each = joined.select("tree", "proof", *rest, F.explode(F.arrays_zip("members", "paths")).alias("one"))
        above = each.select("tree", "one.members.*", *rest, F.concat("one.paths", "proof").alias("proof"))
        if level:
            above = above.drop("digest")
    return above


def build(rows: DataFrame, path: str, group: str = "source", key: str = "doc_id", digest: str = "digest") -> DataFrame:
    """Write the manifest of ``rows`` below ``path`` and return their proofs.

    ``rows`` has a group, a key, the digest of each row and columns to carry
    along. Added are ``group_root``, ``root`` and ``proof``: from the row to
    the root, the digests before and after the node in each run. An input column
    named like one of them is replaced.
    """
    spark = rows.sparkSession
    other = [c for c in rows.columns if c not in (group, key, digest, "group_root", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(F.col(group), *other).alias("carried"))
    ranked = row_ranks(leaves, ["tree"], ["key", "digest"])
    height = _store(ranked.select("tree", F.col("_rank").alias("position"), "digest", "key", "carried"), f"{path}/rows")

    group_roots = _tops(spark.read.parquet(f"{path}/rows/{height - 1}")).select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    ranked = row_ranks(group_roots, ["all"], ["name"])
    groups = _store(ranked.select(F.col("all").alias("tree"), F.col("_rank").alias("position"), "digest", "name"), f"{path}/groups")

    root = _tops(spark.read.parquet(f"{path}/groups/{groups - 1}")).select("tree", "position", F.col("digest").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("proof"))
    tops = _proofs(spark, f"{path}/groups", groups, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("group_root"), "root", "proof")
    proofs = _proofs(spark, f"{path}/rows", height, tops)
    return proofs.select(F.col("key").alias(key), F.col("digest").alias(digest), "carried.*", "group_root", "root", "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and proof lead to."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex sha256 of all digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)

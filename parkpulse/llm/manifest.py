"""Merkle manifest of a dataset: a digest and an inclusion proof for every row.

Each row is a leaf.  The leaves of one source form a tree in key order, every
``FANOUT`` consecutive nodes having one parent, and the roots of the sources
form the top tree.  A proof lists the digests beside the path from a leaf to the
root, so one row can be checked without the others.

Leaves are dealt into aligned groups of ``FANOUT ** LEVELS``; each group builds its
own subtree.  Above that, groups exchange roots as in a butterfly network: in each
round a group gets the roots of the sibling subtrees from one group in each, and
hashes the common ancestor itself.  After the last round every group holds the root
and its own upper proof; nothing has to be passed down.  A round is one shuffle of
at most ``FANOUT`` short rows for each group.

Defined results: nulls are part of the digest, empty texts differ from nulls, rows
with equal keys are ordered by digest, repeated rows are leaves of their own, and
an empty table gives an empty manifest.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkpulse.llm.common import pin, with_small_side
from parkpulse.operators.cumulative import rank_within

FANOUT = 3
LEVELS = 7  # levels of the subtree that one task builds: 2,187 leaves
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# What stands left and right of a node among its siblings, one step for each level.
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values in order: ``-`` for null, else UTF-8 length, ``:`` and the value."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(c) for c in columns]), 256)


def parent(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _climb(digests: list[str], fanout: int, levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a subtree after at most ``levels`` levels, and each leaf's steps up to it."""
    steps: list[list[tuple[str, str]]] = [[] for _ in digests]
    nodes, width = digests, 1
    for _ in range(levels):
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        beside = [("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))]
        for leaf, path in enumerate(steps):
            path.append(beside[leaf // width])
        nodes, width = [parent(run) for run in runs], width * fanout
    return nodes[0], steps


def _levels(count: int, fanout: int, most: int) -> int:
    """Levels of a tree of ``count`` leaves, up to ``most``."""
    return next((level for level in range(most) if fanout ** level >= count), most)


def _exchange(groups: DataFrame, size: int, fanout: int) -> DataFrame:
    """One round: groups whose subtrees of ``size`` groups are siblings swap the roots of these.

    A group sends to the group at its own place in each sibling subtree.  The last subtree may
    hold fewer groups; these then take turns, so that every group still hears from every sibling.
    """
    at, total = F.col("group"), F.col("groups")
    place, mine = at % size, F.floor(at / size)
    family = F.floor(mine / fanout) * fanout
    width = F.least(F.lit(size), total - mine * size)
    numbers = F.array(*[F.lit(i) for i in range(fanout)])
    targets = F.flatten(F.transform(numbers, lambda i: F.when(
        (family + i) * size + place < total,
        F.transform(F.sequence(place, F.greatest(place, F.least(F.lit(size), total - (family + i) * size) - 1), width),
                    lambda p: (family + i) * size + p)).otherwise(F.array().cast("array<bigint>"))))
    sent = groups.where(total > size).select("*", (mine - family).alias("branch"), F.explode(targets).alias("to"))
    heard = sent.groupBy("tree", "groups", F.col("to").alias("group")).agg(
        F.array_sort(F.collect_list(F.struct("branch", "digest"))).alias("family"),
        F.first(F.when(F.col("to") == at, F.col("steps")), ignorenulls=True).alias("steps"))
    branch = F.floor(F.col("group") / size) % fanout

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter("family", keep), lambda x: x["digest"]), "")
    step = F.struct(side(lambda x: x["branch"] < branch).alias("before"), side(lambda x: x["branch"] > branch).alias("after"))
    raised = heard.select("tree", "groups", "group", F.sha2(side(lambda x: F.lit(True)), 256).alias("digest"),
                          F.concat("steps", F.array(step)).alias("steps"))
    return groups.where(total <= size).unionByName(raised)


def tree_groups(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``tree, group, digest, steps`` for the aligned groups of ``leaves`` (``tree, group, rank,
    digest, leaves``): the root of the tree and the steps from the group's subtree up to it."""
    def subtree(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        count = int(rows["leaves"].iloc[0])
        root, _ = _climb(rows["digest"].tolist(), fanout, _levels(count, fanout, levels))
        return pd.DataFrame({"tree": [key[0]], "group": [key[1]], "groups": [-(-count // fanout ** levels)], "digest": [root]})

    roots = leaves.groupBy("tree", "group").applyInPandas(subtree, "tree string, group bigint, groups bigint, digest string")
    groups = pin(roots.withColumn("steps", F.array().cast(STEPS)))
    most = groups.agg(F.max("groups")).first()[0] or 0
    size = 1
    while size < most:
        groups = _exchange(groups, size, fanout)
        size *= fanout
    return pin(groups).drop("groups")


def _placed(leaves: DataFrame, order: list[str], fanout: int, levels: int) -> DataFrame:
    """Give each leaf of each ``tree`` its rank from 0, its group and the tree's number of leaves."""
    ranked = pin(rank_within(leaves, ["tree"], order).withColumn("rank", F.col("rank") - 1))
    counts = pin(ranked.groupBy(F.col("tree").alias("_tree")).agg(F.count(F.lit(1)).alias("leaves")))
    sized = with_small_side(ranked, counts, F.col("tree") == F.col("_tree")).drop("_tree")
    return sized.withColumn("group", F.floor(F.col("rank") / fanout ** levels))


def _fold(digest: str, steps: list[tuple[str, str]]) -> str:
    for before, after in steps:
        digest = parent([before, digest, after])
    return digest


def build_manifest(rows: DataFrame, key: str = "doc_id", source: str = "source", columns: tuple[str, ...] = LEAF_COLUMNS,
                   changed: dict[str, Column] | None = None, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Digest, roots and proof of every row: ``key, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``proof_sha256`` digests all sibling digests from the leaf up to the root.  ``changed`` gives
    other values for some columns, as after tampering or an edit: ``folded_root`` is then the root
    that the changed row and its old proof lead to, and ``verified`` tells whether that is the root.
    """
    # The mark keeps a missing source apart from every name, and before all of them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    received = [(changed or {}).get(c, F.col(c)) for c in columns]
    leaves = pin(rows.select(F.col(key).alias("key"), tree.alias("tree"),
                             leaf_digest([F.col(c) for c in columns]).alias("digest"), leaf_digest(received).alias("received")))
    leaves = _placed(leaves, ["key", "digest"], fanout, levels)
    groups = tree_groups(leaves, fanout, levels)

    # The sources' roots are the leaves of the top tree.
    roots = groups.where(F.col("group") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = _placed(roots, ["name"], fanout, levels)
    upper = tree_groups(tops, fanout, levels).withColumnsRenamed({"digest": "root", "steps": "last_steps"})

    def climb_top(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("rank")
        _, steps = _climb(leaves["digest"].tolist(), fanout, _levels(int(leaves["leaves"].iloc[0]), fanout, levels))
        return pd.DataFrame({"group": key[1], "name": leaves["name"], "steps": [
            [{"before": b, "after": a} for b, a in path] for path in steps]})

    paths = pin(tops.groupBy("tree", "group").applyInPandas(climb_top, f"group bigint, name string, steps {STEPS}")
                .join(upper.drop("tree"), "group").select("name", "root", F.concat("steps", "last_steps").alias("top_steps")))
    proofs = with_small_side(groups, paths, F.col("tree") == F.col("name")).select(
        "tree", "group", F.col("digest").alias("subroot"), "root", F.concat("steps", "top_steps").alias("steps"))

    def prove(leaves: pd.DataFrame, proof: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("rank")
        found = proof.iloc[0]
        above = [(step["before"], step["after"]) for step in found["steps"]]
        _, steps = _climb(leaves["digest"].tolist(), fanout, _levels(int(leaves["leaves"].iloc[0]), fanout, levels))
        paths = [path + above for path in steps]
        return pd.DataFrame({
            "key": leaves["key"], "leaf": leaves["digest"], "subroot": found["subroot"], "root": found["root"],
            "proof_sha256": [parent([side for step in path for side in step]) for path in paths],
            "folded_root": [_fold(digest, path) for digest, path in zip(leaves["received"], paths)]})

    # Keys travel as text, since pandas would turn whole numbers beside a null into fractions.
    named = leaves.withColumn("key", F.col("key").cast("string"))
    proven = named.groupBy("tree", "group").cogroup(proofs.groupBy("tree", "group")).applyInPandas(
        prove, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.select(F.col("key").cast(rows.schema[key].dataType).alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def without_line_breaks(key: str = "doc_id", text: str = "text") -> Column:
    """The text as a careless copy would deliver it: about half of the rows lose their line breaks."""
    half = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 2 == 0
    return F.when(half, F.translate(F.col(text), "\n", "")).otherwise(F.col(text))

"""Merkle manifest of a data set: one digest that vouches for every row, and a proof for each.

Leaves are digests of rows, ordered within groups. Up to eight consecutive
nodes hash to their parent until one node of the group is left, the subroot;
the subroots, ordered by group, hash to the root in the same way.

A node is labelled with the interval of leaf ranks that it covers, and no
pointers are kept. A node's parent is the node one level up whose interval
contains its own; both fall into one bucket of ranks, which is what the join is
on. A node's siblings are what its own interval leaves of its parent's. Proofs
are handed down level by level: at each join a row meets at most eight others,
however large its group is, and only the join above the leaves is as large as
an eighth of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitcast.session import scratch_path
from fitcast.sources.tables import write_parquet

#: Children of a node.
FANOUT = 8
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row as lower-case hex digits.

    Each value counts as its length in UTF-8 bytes, a colon and itself, a null
    as a hyphen, so different rows never read alike.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def _hash_all(nodes: Column) -> Column:
    """Digest of the digests of an array of nodes."""
    return F.sha2(F.array_join(F.transform(nodes, lambda n: n["digest"]), ""), 256)


def fold(digest: str | Column, steps: str | Column = "steps") -> Column:
    """The root that a leaf's digest leads to, given the siblings met on the way up."""
    return F.aggregate(steps, F.col(digest) if isinstance(digest, str) else digest,
                       lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def _rank(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``lo``, a leaf's rank in its group from 0 on, and ``n``, the size of the group.

    Leaves are dealt by ranges of (group, order), so a group may span any
    number of tasks. A task numbers its own rows; what stands before them
    follows from the counts of each range and group.
    """
    keys = ["grp", *order, "digest"]
    dealt = write_parquet(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("at", F.monotonically_increasing_id()),
                          scratch_path(leaves.sparkSession, "manifest-leaves"))
    dealt = dealt.withColumn("part", F.shiftright("at", 33))
    group = Window.partitionBy("grp")
    ranges = (dealt.groupBy("grp", "part").agg(F.min("at").alias("first"), F.count("*").alias("here"))
              .withColumn("upto", F.sum("here").over(group.orderBy("part")))
              .select("grp", "part", (F.col("upto") - F.col("here") - F.col("first")).alias("shift"),
                      F.sum("here").over(group).alias("n")))
    return dealt.join(ranges, ["grp", "part"]).withColumn("lo", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _build(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """Nodes of each level above the leaves: ``(grp, n, lo, hi, digest, members)``.

    ``lo`` and ``hi`` bound the ranks that a node covers, ``members`` are the
    nodes below it. A level holds the groups that have several nodes in the one
    below, the first level all groups; a lone leaf is its group's subroot.
    """
    spark = leaves.sparkSession
    row = F.struct(*(c for c in leaves.columns if c not in ("grp", "digest")))
    below = _rank(leaves, order).select("grp", "n", F.struct(
        "lo", (F.col("lo") + 1).alias("hi"), "digest", row.alias("row")).alias("member"))
    levels, width, largest = [], FANOUT, None
    while largest is None or largest > width // FANOUT:
        nodes = (below.groupBy("grp", "n", F.expr(f"member.lo div {width}").alias("bucket"))
                 .agg(F.sort_array(F.collect_list("member")).alias("members"))
                 .select("grp", "n", F.col("members")[0]["lo"].alias("lo"),
                         F.element_at("members", -1)["hi"].alias("hi"),
                         F.when(F.col("n") > 1, _hash_all(F.col("members")))
                         .otherwise(F.col("members")[0]["digest"]).alias("digest"), "members"))
        levels.append(write_parquet(nodes, scratch_path(spark, "manifest-level")))
        largest = largest or levels[0].agg(F.max("n")).first()[0] or 0
        below = levels[-1].where(F.col("n") > width).select("grp", "n", F.struct("lo", "hi", "digest").alias("member"))
        width *= FANOUT
    return levels


def _subroots(levels: list[DataFrame]) -> DataFrame:
    """``(grp, digest)`` of the topmost node of every group."""
    tops = [nodes.where(F.col("n") <= FANOUT ** (i + 1)).select("grp", "digest") for i, nodes in enumerate(levels)]
    return reduce(DataFrame.unionByName, tops)


def _siblings(lo: Column, hi: Column, members: Column) -> Column:
    """What an interval leaves of its parent's: digests before and after it, each side as one string."""
    sides = [F.array_join(F.transform(F.filter(members, side), lambda m: m["digest"]), "")
             for side in (lambda m: m["hi"] <= lo, lambda m: m["lo"] >= hi)]
    return F.array(F.struct(sides[0].alias("before"), sides[1].alias("after")))


def _hand_down(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The rows of all leaves with their digest and the siblings on the way up, ``steps``.

    ``tops`` has the steps above each group's subroot, and what else all rows of the group get.
    """
    extra = [c for c in tops.columns if c not in ("grp", "steps")]
    parents = None
    for i in reversed(range(len(levels))):
        nodes, width = levels[i], FANOUT ** (i + 1)
        known = nodes.where(F.col("n") <= width).join(tops, "grp")
        if parents is not None:
            c, p = nodes.where(F.col("n") > width).alias("c"), parents.alias("p")
            inside = ((F.col("c.grp") == F.col("p.grp"))
                      & (F.expr(f"c.lo div {width * FANOUT}") == F.expr(f"p.lo div {width * FANOUT}"))
                      & (F.col("p.lo") <= F.col("c.lo")) & (F.col("c.hi") <= F.col("p.hi")))
            steps = F.concat(_siblings(F.col("c.lo"), F.col("c.hi"), F.col("p.members")), F.col("p.steps"))
            known = known.unionByName(c.join(p, inside).select("c.*", *(f"p.{x}" for x in extra), steps.alias("steps")))
        parents = known
    leaf = F.col("_leaf")
    own = F.when(F.col("n") > 1, _siblings(leaf["lo"], leaf["hi"], F.col("members"))).otherwise(F.array().cast(STEPS))
    return (parents.withColumn("_leaf", F.explode("members"))
            .select("_leaf.row.*", "_leaf.digest", *extra, F.concat(own, "steps").alias("steps")))


def prove_rows(rows: DataFrame, digest: Column, group: str, order: list[str]) -> DataFrame:
    """All rows with ``digest``, ``subroot``, ``root`` and ``steps``, the proof that the root covers the row.

    Rows of a group ascend by ``order``, nulls first, and rows that tie by their
    digest; equal rows are leaves of their own. Groups ascend by name in UTF-8
    bytes, the null group first. Each of ``steps`` has the siblings before and
    after the node at one level, from the leaf up; ``fold`` turns a digest and
    its steps into a root. A table without rows has no root and gives no rows.
    Columns that are named like the added ones are replaced.
    """
    added = ("grp", "digest", "subroot", "root", "steps")
    leaves = rows.select(*(c for c in rows.columns if c not in added), digest.alias("digest"),
                         F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"))
    levels = _build(leaves, order)
    subroots = _subroots(levels).select(F.lit("").alias("grp"), "digest", F.col("grp").alias("name"))
    top = _build(subroots, ["name"])
    root = _subroots(top).select("grp", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    tops = _hand_down(top, root).select(F.col("name").alias("grp"), F.col("digest").alias("subroot"), "root", "steps")
    return _hand_down(levels, write_parquet(tops, scratch_path(rows.sparkSession, "manifest-tops")))

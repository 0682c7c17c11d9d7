"""Connected components of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitcast.session import scratch_path
from fitcast.sources.tables import write_parquet


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink the neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves the neighbours above the node (and leaves the node's
    own smaller links to their other end); otherwise the smaller ones and the
    node itself move.
    """
    if larger_only:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = (both.where("b > a").join(least, "a")
                 .select(F.col("least").alias("a"), "b"))
    else:
        least = links.groupBy("b").agg(F.min("a").alias("least"))
        moved = (links.join(least, "b")
                 .select(F.col("least").alias("a"),
                         F.explode(F.array("a", "b")).alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of links ``(a, b)``; component is its smallest node.

    Alternates two relinking steps until each node hangs on its component's
    smallest node. Each round is a few joins and leaves a table in the shared
    scratch folder, so plans stay short and a lost executor costs one round at
    most. The number of rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b")
    now, before = write_parquet(ordered.distinct(), scratch_path(spark, "components")), None
    while True:
        sign = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                       F.expr("bit_xor(xxhash64(b, a, 7))")).first()
        if sign == before or not sign[0]:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = sign
        now = write_parquet(_hang_on_smallest(_hang_on_smallest(now, True), False),
                            scratch_path(spark, "components"))

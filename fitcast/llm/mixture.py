"""Mixing sources to target weights, with a limit on how often a document is repeated."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitcast.session import scratch_path, ship_package
from fitcast.sources.tables import write_parquet

WORD = r"[^\x20\x09-\x0D]+"
#: A draw decides in steps of one part in so many.
DRAWS = 4096

PLAN = ("source string, size_class int, source_size long, target double, whole int, draws int")


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, epochs: float) -> np.ndarray:
    """Split ``total`` by weight with each share at most ``epochs`` times its size.

    What a capped share can't take is split over the others by weight, until
    none is above its cap. If all are capped, the shares add up to less.
    """
    caps, shares = sizes * float(epochs), np.zeros(len(sizes))
    free = (weights > 0) & (caps > 0)
    while free.any():
        rest = total - shares[~free].sum()
        even = rest * weights / weights[free].sum()
        over = free & (even >= caps)
        if not over.any():
            shares[free] = even[free]
            break
        shares[over] = caps[over]
        free &= ~over
    return shares


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (1, 2, 3)) -> list[float]:
    """Weights that repeat a cycle over the sources in code point order, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for place, i in enumerate(order):
        weights[i] = float(cycle[place % len(cycle)])
    return weights


def _size_class(size: Column) -> Column:
    return F.when(size > 0, F.floor(F.log2(size))).otherwise(-1).cast("int")


def _draw(seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS)).cast("int")


def mixture_plan(sized: DataFrame, weigh=cycled_weights, share: float = 1.0, epochs: float = 3, seed: int = 0) -> DataFrame:
    """How often to take the documents of each source and size class.

    ``sized`` has ``doc_id``, ``source`` and ``size``. ``share`` of all words is
    split over the sources by water-filling. A source's documents are taken
    ``whole`` times each, and once more if their seeded draw is below
    ``draws``. Draws are settled from the longest documents to the shortest and
    each class makes up for the rounding of the one before, so a source comes
    as near its target as its shortest documents allow. Only sums per draw are
    grouped, at most ``DRAWS`` rows for a source and size class.
    """
    ship_package(sized.sparkSession)
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = np.array([float(r["size"]) for r in totals])
    targets = water_fill(sizes, np.array(weigh([r["source"] for r in totals])), share * sizes.sum(), epochs)
    known = {r["source"]: (int(r["size"]), float(t)) for r, t in zip(totals, targets)}

    def settle(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        source = None if pd.isna(key[0]) else key[0]
        size, target = known[source]
        repeats = target / size if size else 0.0
        whole, part = int(repeats), repeats - int(repeats)
        rows, owed = [], 0.0
        for size_class, group in sorted(sums.groupby("size_class"), reverse=True):
            taken = np.zeros(DRAWS + 1)
            taken[group["draw"].to_numpy() + 1] = group["size"].to_numpy()
            taken = np.cumsum(taken)
            owed += part * taken[-1]
            draws = int(np.argmin(np.abs(taken - owed))) if part else 0
            owed -= taken[draws]
            rows.append((source, size_class, size, target, whole, draws))
        return pd.DataFrame(rows, columns=["source", "size_class", "source_size", "target", "whole", "draws"])

    sums = sized.groupBy("source", _size_class(F.col("size")).alias("size_class"), _draw(seed).alias("draw")).agg(
        F.sum("size").alias("size"))
    return write_parquet(sums.groupBy("source").applyInPandas(settle, PLAN), scratch_path(sized.sparkSession, "mixture"))


def with_repeats(sized: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, the times each document is taken."""
    plan = plan.withColumnsRenamed({"source": "_source", "size_class": "_class"})
    on = sized["source"].eqNullSafe(plan["_source"]) & (_size_class(sized["size"]) == plan["_class"])
    return (sized.join(plan, on)
            .withColumn("repeats", F.col("whole") + (_draw(seed) < F.col("draws")).cast("int"))
            .drop("_source", "_class", "whole", "draws"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``, stored so that texts are read once."""
    return write_parquet(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                     word_count(F.col("text")).alias("size")),
                         scratch_path(docs.sparkSession, "sizes"))


def mix_sources(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The mixture itself: each document as often as it is taken, numbered by ``repetition`` from 1.

    Documents that are not taken are left out; the other columns pass through,
    but a column called ``repetition`` is replaced. Nulls in ``source`` form a
    source of their own, null texts have no words.
    """
    docs = docs.drop("repetition")
    chosen = mixture_plan(sized_documents(docs), seed=seed, **plan)
    sized = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        word_count(F.col("text")).alias("size"))
    taken = with_repeats(sized, chosen, seed).where("repeats > 0")
    return taken.select("row.*", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("repetition"))

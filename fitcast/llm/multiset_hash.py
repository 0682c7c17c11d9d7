"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Each paragraph has a wide vector of numbers, and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two. The order of
paragraphs doesn't matter, and a paragraph is added to or taken from a
fingerprint without the rest of the text.

The first lanes add up 62-bit hashes of whole paragraphs and tell documents
apart. The others estimate how much two documents share: there, a paragraph's
vector is the sum over its distinct runs of three words. A run starts at every
word, so an inserted word changes only the runs around it. Each run adds the 64
bits of its hash to 64 counters. Taken as steps up and down, the counters of two
documents differ by about the square root of the number of runs that only one
of them has.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lanes for whole paragraphs, of 62 bits each.
PARAGRAPH_LANES, PARAGRAPH_MASK = 4, (1 << 62) - 1
#: Sixteen longs hold the 64 counters, four of 14 bits in each, with room between them for a carry.
COUNTER_LONGS, COUNTER_BITS = 16, 14
ONE_EACH, COUNTERS = 0x0001000100010001, 0x3FFF3FFF3FFF3FFF
LANES = PARAGRAPH_LANES + 1 + COUNTER_LONGS

#: Documents of one range when neighbours by id are brought together, and most ranges.
ROWS_PER_RANGE, MOST_RANGES = 1000, 10_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _sum(values: Column, term, mask: int) -> Column:
    """Sum of ``term`` over an array, with every lane of ``mask`` modulo its width."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + term(x)).bitwiseAND(F.lit(mask)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text, an array of ``LANES`` longs. Null reads as empty: all zero."""
    def lanes(hashes: Column) -> Column:
        paragraphs, runs = hashes["paragraphs"], hashes["runs"]
        return F.array(
            *(_sum(paragraphs, lambda h, i=i: F.xxhash64(h, F.lit(i)).bitwiseAND(F.lit(PARAGRAPH_MASK)), PARAGRAPH_MASK)
              for i in range(PARAGRAPH_LANES)),
            F.size(runs).cast("long"),
            *(_sum(runs, lambda h, i=i: F.shiftrightunsigned(h, i).bitwiseAND(F.lit(ONE_EACH)), COUNTERS)
              for i in range(COUNTER_LONGS)))

    def runs(paragraph: Column) -> Column:
        """Distinct hashes of the runs that start at each word; fewer than three words are one run."""
        def of(words: Column) -> Column:
            starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1)))
            return F.array_distinct(F.transform(
                starts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))))

        words = F.filter(F.split(paragraph, r"\s+"), lambda word: word != "")
        return _let(F.transform(words, lambda word: F.xxhash64(word)), of)

    def hashes(paragraphs: Column) -> Column:
        return F.struct(F.transform(paragraphs, lambda p: F.xxhash64(p)).alias("paragraphs"),
                        F.flatten(F.transform(paragraphs, runs)).alias("runs"))

    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")
    return _let(_let(paragraphs, hashes), lanes)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of both (``sign`` 1), or of ``a`` without those of ``b`` (-1)."""
    def lane(x: Column, y: Column, i: int) -> Column:
        if i == PARAGRAPH_LANES:
            return x + y * sign
        mask = PARAGRAPH_MASK if i < PARAGRAPH_LANES else COUNTERS
        # A subtrahend's complement within the mask, plus one in each lane, is its negative.
        ones = 1 if i < PARAGRAPH_LANES else ONE_EACH
        if sign < 0:
            y = (F.lit(mask) - y + F.lit(ones)).bitwiseAND(F.lit(mask))
        if i < PARAGRAPH_LANES:
            return (x + y).bitwiseAND(F.lit(mask))
        # The topmost counter would carry into the sign: add the lower three and it apart.
        low, top = 0x00003FFF3FFF3FFF, 0x3FFF000000000000
        return ((x.bitwiseAND(F.lit(low)) + y.bitwiseAND(F.lit(low))).bitwiseAND(F.lit(low))).bitwiseOR(
            F.shiftleft((F.shiftrightunsigned(x, 48) + F.shiftrightunsigned(y, 48)).bitwiseAND(F.lit(0x3FFF)), 48)
            .bitwiseAND(F.lit(top)))

    return F.array(*(lane(a[i], b[i], i) for i in range(LANES)))


def _energy(a: Column, b: Column | None = None) -> Column:
    """Estimated number of runs of a fingerprint, or of those that only one of two has (64-fold)."""
    size = a[PARAGRAPH_LANES] - (b[PARAGRAPH_LANES] if b is not None else 0)
    turn = 1 << COUNTER_BITS

    def squares(x: Column, y: Column | None = None) -> Column:
        total = F.lit(0).cast("long")
        for at in range(0, 64, 16):
            lane = F.shiftrightunsigned(x, at).bitwiseAND(F.lit(turn - 1))
            if y is not None:
                lane = lane - F.shiftrightunsigned(y, at).bitwiseAND(F.lit(turn - 1))
            step = F.pmod(2 * lane - size + turn, F.lit(2 * turn)) - turn
            total = total + step * step
        return total

    counters = F.slice(a, PARAGRAPH_LANES + 2, COUNTER_LONGS)
    found = (F.transform(counters, lambda x: squares(x)) if b is None
             else F.zip_with(counters, F.slice(b, PARAGRAPH_LANES + 2, COUNTER_LONGS), squares))
    return F.aggregate(found, F.lit(0).cast("long"), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Share of runs that two fingerprints have in common, from 0 to 1; exactly 1 for equal ones."""
    both = _energy(a) + _energy(b)
    return (F.when(a == b, 1.0).when(both == 0, 0.0)
            .otherwise(F.greatest(F.lit(0.0), 1 - _energy(a, b) / both)))


def hex_digits(vector: Column) -> Column:
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` of the following row by descending id; after the last comes the first.

    Rows are dealt out by ranges of ids, and the first row of a range goes to
    the range before it as well, so that no task sees more than its range. Rows
    with a null id come last.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    ranges = min(MOST_RANGES, 1 + docs.count() // ROWS_PER_RANGE)
    firsts = [r[0] for r in docs.select(place.alias("place")).repartitionByRange(ranges, F.desc("place"))
              .groupBy(F.spark_partition_id()).agg(F.max("place").alias("first")).orderBy(F.desc("first"))
              .select("first").collect()] or [0]
    step = int(len(firsts) ** 0.5) + 1
    coarse, fine = F.array(*map(F.lit, firsts[::step])), F.array(*map(F.lit, firsts))
    skipped = (F.size(F.filter(coarse, lambda first: first >= F.col("_place"))) - 1) * step
    placed = (docs.withColumn("_place", place).withColumn("_skipped", skipped)
              .withColumn("_range", F.col("_skipped") - 1 + F.size(
                  F.filter(F.slice(fine, F.col("_skipped") + 1, step), lambda first: first >= F.col("_place")))))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(firsts))).alias("range"), F.lit(True).alias("guest"))
    begins = F.col("_place") == F.element_at(fine, F.col("_range") + 1)
    dealt = placed.withColumn("_at", F.explode(F.when(begins, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc("_place"))
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_at.guest")).drop("_place", "_skipped", "_range", "_at"))

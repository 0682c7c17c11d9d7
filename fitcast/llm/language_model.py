"""Language-model scores of documents from a log-frequency Bloom filter of n-gram counts.

Word and pair counts are exact sums over the whole training text. Frequent
words fit a table that every task holds; all others are one class to the words
beside them, and share its probability by their own counts. Counts of pairs go
into a Bloom filter that is broadcast: a count is quantised to a level on a
logarithmic scale and the pair is inserted once for each level up to its own, so
that its count is read back by asking for level after level until one is
missing.

A word after a context is scored by the pair's share of the context if the
training text has the pair, else by its overall share times what the context
leaves for such words. The two add up to a distribution.

Both what is frequent and the filter's size are shares of the training text, so
what tasks hold stays bounded. Pairs below the filter's share, which only a
training text of over ``FREQUENT_PAIRS`` tokens has, are joined to the
documents, with counts rounded to the same levels: where a pair is found doesn't
change a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitcast.llm.words import mix, text_runs, word_hashes
from fitcast.session import scratch_path, ship_package
from fitcast.sources.tables import write_parquet

#: A word is held by every task from this share of all tokens on, a pair by the filter: at most so many of each.
FREQUENT_WORDS, FREQUENT_PAIRS = 1 << 20, 1 << 27
#: Filter bits per entry, and bits that an entry sets.
BITS_PER_ENTRY, PROBES = 16, 4
#: Smallest count of each level, from level 1 on.
LEVEL_COUNTS = np.unique(np.floor(1.25 ** np.arange(180)))
DISCOUNT = 0.75
#: Counted pairs of a shard of the filter. Contexts with a larger share of all tokens than one in HOT are split over shards.
SHARD_TOKENS, HOT = 1 << 21, 4096
#: The end of a text, which also stands before its first word.
END = START = np.uint64(0x452821E638D01377)

_HIGH = np.uint64(32)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a run of texts (words, then an end for each text), those before them, and limits."""
    words, bounds = word_hashes(data, offsets)
    found = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.roll(found, 1)
    before[bounds[:-1]] = START
    return found, before, bounds


class Lookup:
    """Positions of 64-bit hashes in a sorted array, by their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        bits = max(1, int(len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        slot = (hashes >> self.shift).astype(np.int64)
        at, end = self.starts[slot], self.starts[slot + 1]
        found = np.where((self.keys[at] == hashes) & (at < end), at, -1)
        left = np.flatnonzero((found < 0) & (at + 1 < end))
        while len(left):
            at[left] += 1
            hit = self.keys[at[left]] == hashes[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit & (at[left] + 1 < end[left])]
        return found


def blocks_and_bits(keys: np.ndarray, level: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block, in filters of the given sizes, and the bits in it that stand for keys at a level."""
    hashes = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    bits = np.zeros(len(keys), np.uint64)
    for i in range(PROBES):
        bits |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return ((hashes >> _HIGH) * sizes) >> _HIGH, bits


class LogBloomFilter:
    """Bloom filter that holds a level from 1 up for each key, read by repeated membership probes.

    All bits of an entry are in one block, so a probe reads memory once.
    """

    def __init__(self, keys: np.ndarray, levels: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY):
        self.blocks = np.zeros(1 + int(levels.sum()) * bits_per_entry // 64, np.uint64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            at, bits = blocks_and_bits(keys[levels >= level], level, np.uint64(len(self.blocks)))
            np.bitwise_or.at(self.blocks, at.astype(np.int64), bits)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each key, 0 if it isn't held."""
        return Shards([(0, self.blocks.tobytes())], 1).levels(keys, np.zeros(len(keys), np.int64))


class Shards:
    """Filters of several shards, each built by its own task, as one array of blocks."""

    def __init__(self, filters: list[tuple[int, bytes]], count: int):
        self.blocks = np.frombuffer(b"".join([bytes(8), *(blocks for _, blocks in filters)]), np.uint64)
        self.sizes, self.starts = np.ones(count, np.uint64), np.zeros(count, np.uint64)  # no pairs: the empty block
        at = 1
        for shard, blocks in filters:
            self.sizes[shard], self.starts[shard] = len(blocks) // 8, at
            at += len(blocks) // 8

    def levels(self, keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
        """Level of each key in its shard, 0 if it isn't held."""
        out, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 1
        sizes, starts = self.sizes[shards], self.starts[shards]
        while len(left):
            at, bits = blocks_and_bits(keys, level, sizes)
            held = self.blocks[(at + starts).astype(np.int64)] & bits == bits
            left, keys, sizes, starts = (x[held] for x in (left, keys, sizes, starts))
            out[left] = level
            level += 1
        return out


class Vocabulary:
    """Frequent words with their counts; the last place stands for all others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, rest = words[order], total - int(counts.sum())
        self.counts = np.append(counts[order], rest).astype(np.float64)
        self.total = total
        # Half an occurrence is added to each word, and one unseen word is a member of the last class.
        self.log_total = float(np.log10(total + 0.5 * (distinct + 1)))
        added = np.append(np.full(len(words), 0.5), 0.5 * (distinct - len(words) + 1))
        self.log_class = float(np.log10(rest + added[-1]))
        self.log_share = np.log10(self.counts + added) - self.log_total
        self.shards = 1 + total // SHARD_TOKENS

    def places(self, lookup: Lookup, found: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of tokens and of the tokens before them."""
        at = lookup.find(found).astype(np.int64)
        at[at < 0] = len(self.words)
        context = np.roll(at, 1)
        opening = lookup.find(np.array([START]))[0]
        context[before == START] = opening if opening >= 0 else len(self.words)
        return context, at

    def shard(self, context: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The shard of a pair is that of its context, unless this is very frequent."""
        spread = np.where(self.counts[context] * HOT > self.total, pairs, context)
        return (mix(spread.astype(np.uint64)) % np.uint64(self.shards)).astype(np.int64)


def pair_keys(context: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of pairs of places."""
    return (context << 32) | at


def count_level(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_COUNTS, counts, "right")


@dataclass
class Model:
    """What tasks need to score text."""

    vocabulary: Vocabulary
    left: np.ndarray  # log10 of what a context leaves for words that never follow it in the training text
    pairs: Shards
    least: int  # level from which on the filter holds pairs

    def score(self, lookup: Lookup, found: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each token: its place, its score, and the key of its pair if the filter holds none.

        A word of the last class has the score of the class.
        """
        context, at = self.vocabulary.places(lookup, found, before)
        keys = pair_keys(context, at)
        levels = self.pairs.levels(keys.astype(np.uint64), self.vocabulary.shard(context, keys))
        scores = self.vocabulary.log_share[at] + self.left[context]
        held = levels > 0
        counts = LEVEL_COUNTS[np.minimum(levels[held] + self.least - 1, len(LEVEL_COUNTS)) - 1]
        scores[held] = np.minimum(0, np.log10((counts - DISCOUNT) / np.maximum(self.vocabulary.counts[context[held]], 1)))
        return at, scores, np.where(held, -1, keys)


def _summed(texts: DataFrame, schema: str, keys_of) -> DataFrame:
    """Counts of the keys that ``keys_of`` finds in runs of tokens, summed within tasks as far as memory allows."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        waiting, held, columns = [], 0, keys_of()

        def summed() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns(keys)), pa.array(counts)], names)

        for batch in batches:
            for _, _, data, offsets in text_runs(batch.column(0)):
                waiting.append(columns.keys(*tokens(data, offsets)[:2]))
                held += len(waiting[-1])
                if held > 4_000_000:
                    yield summed()
                    waiting, held = [], 0
        if waiting:
            yield summed()

    return texts.mapInArrow(run, schema)


class TokenKeys:
    """Tokens counted by their hash."""

    keys = staticmethod(lambda found, before: found)

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        return [keys.view(np.int64)]


class PairKeys:
    """Pairs counted by their places, with the shard that they go to."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.lookup = vocabulary, Lookup(vocabulary.words)

    def keys(self, found: np.ndarray, before: np.ndarray) -> np.ndarray:
        return pair_keys(*self.vocabulary.places(self.lookup, found, before))

    def __call__(self, keys: np.ndarray) -> list[np.ndarray]:
        return [self.vocabulary.shard(keys >> 32, keys), keys]


def build_shards(shared: Broadcast, least: int, bits_per_entry: int):
    """Function for Arrow batches of ``(shard, pair, n)`` that makes the shards' filters.

    It also returns, for each context, the shares given to the words that follow
    it and their overall shares, and the pairs below the level ``least``.
    """
    kinds = {"shard": pa.int64(), "blocks": pa.binary(), "context": pa.int64(), "given": pa.float64(),
             "plain": pa.float64(), "pair": pa.int64(), "level": pa.int64()}

    def rows(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[k], t) if k in columns else pa.nulls(size, t)
                                           for k, t in kinds.items()], list(kinds))

    def chunks(batches):
        """Batches put together to half a million rows or more, so that sums by context pay."""
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) > 500_000:
                yield pa.Table.from_batches(waiting)
                waiting = []
        if waiting:
            yield pa.Table.from_batches(waiting)

    def run(batches):
        vocabulary, kept = shared.value, []
        for chunk in chunks(batches):
            shard, pair, n = (column.to_numpy() for column in chunk.columns)
            context, level = pair >> 32, count_level(n)
            seen, at = np.unique(context, return_inverse=True)
            yield rows(context=seen, given=np.bincount(at, LEVEL_COUNTS[level - 1] - DISCOUNT),
                       plain=np.bincount(at, 10 ** vocabulary.log_share[pair & 0xFFFFFFFF]))
            high = level >= least
            kept.append((shard[high].astype(np.int32), pair[high], (level[high] - least + 1).astype(np.uint8)))
            if not high.all():
                yield rows(pair=pair[~high], level=level[~high])
        if kept:
            shard, pair, level = (np.concatenate(x) for x in zip(*kept))
            for one in np.unique(shard).tolist():
                made = LogBloomFilter(pair[shard == one].astype(np.uint64), level[shard == one], bits_per_entry)
                yield rows(shard=[one], blocks=[made.blocks.tobytes()])

    return run, ", ".join(f"{k} {'binary' if k == 'blocks' else 'double' if k in ('given', 'plain') else 'long'}" for k in kinds)


def _arrays(frame: DataFrame) -> list[np.ndarray]:
    """Columns of a frame with a bounded number of rows."""
    return [column.to_numpy() for column in frame.toArrow().columns]


def train(texts: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """Model, exact counts ``(token, n)`` and pairs ``(pair, level)`` outside its filter of a column of texts."""
    spark = texts.sparkSession
    ship_package(spark)
    counts = _summed(texts, "token long, n long", TokenKeys).groupBy("token").agg(F.sum("n").alias("n"))
    counts = write_parquet(counts, scratch_path(spark, "token-counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, frequency = _arrays(counts.where(F.col("n") >= max(1, total / FREQUENT_WORDS)))
    vocabulary = Vocabulary(words.view(np.uint64), frequency, total, distinct)
    least = int(count_level(max(1, total / FREQUENT_PAIRS)))
    shared = spark.sparkContext.broadcast(vocabulary)

    # The exchange by shard serves the sums too, as a shard has all counts of its pairs.
    pairs = (_summed(texts, "shard long, pair long, n long", lambda: PairKeys(shared.value))
             .repartition(vocabulary.shards, "shard").groupBy("shard", "pair").agg(F.sum("n").alias("n")))
    built = write_parquet(pairs.mapInArrow(*build_shards(shared, least, BITS_PER_ENTRY)), scratch_path(spark, "pair-filters"))

    context, given, plain = _arrays(built.where("context is not null").groupBy("context").agg(F.sum("given"), F.sum("plain")))
    rest = np.zeros((2, len(vocabulary.counts)))
    rest[:, context] = given / np.maximum(vocabulary.counts[context], 1), plain
    left = np.log10(np.maximum(1 - rest[0], 1e-6)) - np.log10(np.maximum(1 - rest[1], 1e-6))
    filters = built.where("blocks is not null").select("shard", "blocks").toArrow().to_pylist()
    shards = Shards([tuple(f.values()) for f in filters], vocabulary.shards)
    return Model(vocabulary, left, shards, least), counts, built.where("pair is not null").select("pair", "level")


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the documents that meet ``training`` and score all of them.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``:
    tokens are the words between ASCII white space with A-Z in lower case, and
    one end per text; ``n_known`` of them occur in the training text;
    ``base_score`` is the log10 probability by word shares alone and ``score``
    the model's. A null text counts as empty: it has its end only.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    model, counts, others = train(docs.where(training).select("text"))
    shared, log_total, log_class = spark.sparkContext.broadcast(model), model.vocabulary.log_total, model.vocabulary.log_class

    def run(batches):
        model = shared.value
        vocabulary = model.vocabulary
        lookup = Lookup(vocabulary.words)
        for batch in batches:
            for first, after, data, offsets in text_runs(batch.column(1)):
                found, before, bounds = tokens(data, offsets)
                at, scores, pairs = model.score(lookup, found, before)
                rare = at == len(vocabulary.words)
                shares = np.where(rare, 0, vocabulary.log_share[at])
                sums = [np.add.reduceat(x, bounds[:-1]) for x in ((~rare).astype(np.int64), shares, scores)]
                joined = (pairs >= 0) & (model.least > 1)
                lists = [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(chosen))[bounds].astype(np.int32)),
                                                  pa.array(values[chosen]))
                         for values, chosen in ((found.view(np.int64), rare), (pairs, joined), (
                             scores + np.log10(np.maximum(vocabulary.counts[np.maximum(pairs, 0) >> 32], 1)), joined))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, after - first), pa.array(np.diff(bounds)), *map(pa.array, sums), *lists],
                    ["doc_id", "n_tokens", "n_frequent", "log_shares", "partial_score", "rare", "pairs", "plain"])

    scored = docs.mapInArrow(run, "doc_id long, n_tokens long, n_frequent long, log_shares double, partial_score double, "
                                  "rare array<bigint>, pairs array<bigint>, plain array<double>")
    scored = write_parquet(scored.withColumn("row", F.monotonically_increasing_id()), scratch_path(spark, "token-scores"))
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.count("*").alias("n_class"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_rare")))
    out = scored.drop("rare", "pairs", "plain").join(rare, "row", "left").fillna(0, ["n_rare", "n_class", "log_rare"])
    gain = F.lit(0.0)
    if model.least > 1:
        # What a pair's count gives beyond the score that its word has without the pair.
        level_count = F.get(F.lit(LEVEL_COUNTS.tolist()), F.col("level").cast("int") - 1)
        gains = (scored.select("row", F.explode(F.arrays_zip("pairs", "plain")).alias("p")).select("row", "p.*")
                 .join(others, F.col("pairs") == F.col("pair"))
                 .groupBy("row").agg(F.sum(F.log10(level_count - DISCOUNT) - F.col("plain")).alias("gain")))
        out, gain = out.join(gains, "row", "left"), F.coalesce("gain", F.lit(0.0))
    return out.select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("log_shares") + F.col("log_rare") - F.col("n_class") * log_total).alias("base_score"),
        (F.col("partial_score") + F.col("log_rare") - F.col("n_class") * log_class + gain).alias("score"))

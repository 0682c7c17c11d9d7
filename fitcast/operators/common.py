"""Plan helpers shared by operators: bounded broadcasts, salting and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a catalogue-sized side may have before it is no
# longer broadcast. Rules and rate bands are catalogue tables whose size does
# not grow with the fleet; the check still guards against a catalogue that
# does grow, in which case the shuffled, salted join is used.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Number of salt buckets a hot join key is split into on the shuffled path.
DEFAULT_SALT_BUCKETS = 32


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows; a plain count, which no single task gathers."""
    return df.count() <= max_rows


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size explicit repartitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def salt_column(key: str, buckets: int) -> F.Column:
    """A deterministic salt in [0, buckets) derived from a high-cardinality key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def replicate_for_salt(df: DataFrame, buckets: int, name: str = "salt") -> DataFrame:
    """Copy each row of the small side once per salt bucket."""
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))

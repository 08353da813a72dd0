"""Many-to-one joins that handle skewed keys, such as a large city or the id 'unknown'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from listinglake.scale.checkpoints import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.listinglake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A hot key holds at least this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION.
# Milder skew is left to adaptive query execution (AQE).
HOT_KEY_FRACTION = 0.002

# A stream's hot keys are not known in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16


class Lookup:
    """A lookup table with one row per join key, for joining to larger DataFrames.

    The table is materialized and its size estimated once. If it fits the broadcast threshold, it
    is broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted.
    Pass `stored=True` to skip materialization for data already persisted to files.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], stored: bool = False):
        self.keys = list(keys)
        aggregates = (
            F.expr("count(*) AS count"),
            _estimate_size_bytes(df).alias("bytes"),
        )
        if stored:
            self.rows, stats = df, df.agg(*aggregates).first()
        else:
            self.rows, stats = materialize_with_metrics(df, *aggregates)
        self.count = stats["count"]
        threshold = df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self.is_small = stats["bytes"] <= int(threshold)

    def attach(
        self, df: DataFrame, how: str = "inner", unique_keys: bool = False
    ) -> DataFrame:
        """Join `df` (the left side) to the lookup. `how` is inner, left, left_semi or left_anti.

        Set `unique_keys` to skip salting when the keys in `df` are unique and so cannot be skewed.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), self.keys, how)
        if unique_keys:
            return df.join(self.rows.hint("merge"), self.keys, how)
        return _salted_join(df, self.rows, self.keys, how)

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys in a small `df`, without shuffling the lookup."""
        if self.is_small:
            return self
        keys_df = df.select(*self.keys).distinct()
        return Lookup(
            lookup_join(self.rows, keys_df, self.keys, "left_semi"), self.keys
        )


class KeyFilter:
    """A row filter built from all of a table's distinct keys, with `chosen` marking those to keep.

    Uses a semi join on the chosen keys or an anti join on the rest, whichever set is smaller.
    This avoids shuffling the table on both initial loads, where nearly all keys are new, and
    incremental loads, where few are.
    """

    def __init__(self, flagged_keys_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        aggregates = (
            F.expr("count_if(chosen) AS chosen"),
            F.expr("count_if(NOT chosen) AS others"),
        )
        self.marked, counts = materialize_with_metrics(flagged_keys_df, *aggregates)
        self.count = counts["chosen"]
        self.others = counts["others"]

    @property
    def chosen(self) -> DataFrame:
        return self.marked.filter("chosen")

    def pick(self, df: DataFrame, unique_keys: bool = False) -> DataFrame:
        if not self.others:
            return df
        use_semi_join = self.count <= self.others
        keys_df = self.marked.filter(F.col("chosen") == use_semi_join).select(self.keys)
        how = "left_semi" if use_semi_join else "left_anti"
        return Lookup(keys_df, self.keys, stored=True).attach(df, how, unique_keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df, keys).attach(df, how)


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Estimate the hash table size of `df`: a fixed cost per row plus variable-length data."""
    size_exprs = [str(16 * (len(df.columns) + 1))]
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"nvl(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"4L * nvl(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted across shuffle partitions, replicating only their lookup rows.

    The salt is derived from the input partition id. Unlike a row hash, it spreads duplicate rows,
    and unlike a random value, it is stable across task retries.
    """
    if df.isStreaming:
        num_salts = STREAM_SALT_BUCKETS
        is_hot = F.lit(True)
    else:
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = F.xxhash64(*keys)
        hot_hashes = (
            df.select(key_hash.alias("hash"))
            .freqItems(["hash"], HOT_KEY_FRACTION)
            .first()[0]
        )
        is_hot = key_hash.isin(hot_hashes)
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated_df = lookup_df.withColumn("_salt", exploded_salts).hint("merge")
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )

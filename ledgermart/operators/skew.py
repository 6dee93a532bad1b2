"""Data skew detection and mitigation.

A settlement account, a large file or a heavily duplicated posting may account for a third of all
rows. Partial aggregation reduces such a key before the shuffle; a join has to salt it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgermart.sources.scratch import materialize_with_aggregates

# Fraction of rows sampled to estimate key frequencies. The sample only affects partitioning,
# never a job's results.
_SAMPLE_SHARE = 0.01

# A key with at most this many rows is not worth salting, regardless of its share of the data.
_FEW_ROWS = 5_000

# A skewed key gets this many salt buckets for each shuffle partition that it would fill.
_PARTS_PER_PARTITION = 8

_BYTES_PER_SCAN_TASK = 128 * 2**20


@dataclass(frozen=True)
class SkewedKeys:
    """The values of `key` whose rows would fill more than half a shuffle partition.

    There are at most two per partition, so they can be inlined in the query plan at any scale.
    `parts` maps the hash of each skewed key to its number of salt buckets.
    """

    key: Sequence[str]
    parts: dict[int, int]

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> SkewedKeys | None:
        """Return the skewed keys in `rows`, or None if there are none. Triggers Spark jobs."""
        sample_df = rows.select(xxhash64(*key).alias("_key")).sample(
            _SAMPLE_SHARE, seed=1
        )
        key_counts, (total_count, max_count) = materialize_with_aggregates(
            sample_df.groupBy("_key").count(), F.sum("count"), F.max("count")
        )
        rows_per_partition = (total_count or 0) / shuffle_partitions(rows)
        threshold = max(rows_per_partition / 2, _FEW_ROWS * _SAMPLE_SHARE)
        if (max_count or 0) <= threshold:
            return None
        num_buckets = ceil(
            col("count") / rows_per_partition * _PARTS_PER_PARTITION
        ).cast("int")
        return cls(
            key,
            dict(
                key_counts.where(col("count") > threshold)
                .select("_key", num_buckets)
                .collect()
            ),
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add `_parts`, the number of salt buckets for each row's key (1 if it is not skewed)."""
        key_hash = xxhash64(*self.key)
        skewed_hashes = lit(list(self.parts))
        bucket_counts = lit(list(self.parts.values()))
        # Map lookup is a linear scan, so check set membership first to skip it for non-skewed keys.
        num_buckets = when(
            key_hash.isin(*self.parts),
            map_from_arrays(skewed_hashes, bucket_counts)[key_hash],
        )
        return rows.withColumn("_parts", coalesce(num_buckets, lit(1)))

    def only(self, rows: DataFrame) -> DataFrame:
        """Return only the rows with a skewed key."""
        return self.mark(rows).where(col("_parts") > 1).drop("_parts")

    def for_every_salt(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, adding a 0-based `_salt` column."""
        salt = explode(sequence(lit(0), col("_parts") - 1))
        return self.mark(lookup).withColumn("_salt", salt).drop("_parts")


def skewed_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a `lookup` with few rows per key.

    A lookup within the session's broadcast threshold is broadcast, so `rows` is not shuffled.
    Otherwise, skewed keys are salted across tasks and their lookup rows are replicated for each
    salt. The lookup should be materialized so that its size is known. `keys_from` is a DataFrame
    with the same keys as `rows` that is cheaper to sample.
    """
    sample_source = rows if keys_from is None else keys_from
    if not fits_broadcast(lookup) and (
        skewed_keys := SkewedKeys.find(sample_source, key)
    ):
        # Unlike a random salt, the input partition ID is deterministic across task retries.
        salt = spark_partition_id() % col("_parts")
        rows = skewed_keys.mark(rows).withColumn("_salt", salt).drop("_parts")
        lookup = skewed_keys.for_every_salt(lookup)
        key = [*key, "_salt"]
    return join_on(rows, lookup, key, how, condition).drop("_salt")


def join_on(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on `key` and an optional extra `condition`, without duplicating the join key columns."""
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small source across all cores before expensive per-row processing.

    Its few input partitions may be heavily skewed after a filter. A large source has enough
    partitions to use all cores, and is not shuffled.
    """
    return rows.repartition(get_parallelism(rows)) if is_small(rows) else rows


def is_small(rows: DataFrame) -> bool:
    """Return whether a source's estimated size is at most one full scan task per core."""
    return estimate_size_in_bytes(rows) <= get_parallelism(rows) * _BYTES_PER_SCAN_TASK


def get_parallelism(rows: DataFrame) -> int:
    """Return the cluster's default parallelism, i.e. its number of concurrent tasks."""
    return rows.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a materialized table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a materialized table is within the session's broadcast join threshold."""
    return (
        estimate_size_in_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )

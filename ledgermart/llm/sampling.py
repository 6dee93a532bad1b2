"""Bounded-size sampling for model training and cost profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 2**62


def bounded_sample(df: DataFrame, limit: int, *key_columns: Column | str) -> DataFrame:
    """Sample about `limit` rows and never more, or return all rows if they are within the limit.

    Rows are selected by a hash of `key_columns`, so the sample does not depend on partitioning.
    """
    row_count = df.count()
    if row_count <= limit:
        return df
    bucket = pmod(xxhash64(*key_columns), lit(_HASH_BUCKETS))
    return (
        df.where(bucket < _HASH_BUCKETS * limit // row_count)
        .orderBy(bucket)
        .limit(limit)
    )

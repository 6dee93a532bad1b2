"""A bounded-size Bloom filter for pruning non-matching rows before a join's shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ledgermart.operators.skew import fits_broadcast, skewed_join
from ledgermart.sources.scratch import materialize, materialize_with_aggregates

# This many keys per cell gives a false positive rate of about 5%.
_KEYS_PER_CELL = 8
_MAX_CELLS = 2_000_000


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Perform an exact semi join with a large set of distinct keys that match few rows of `df`."""
    keys_df, (num_keys,) = materialize_with_aggregates(keys_df.select(key), count("*"))
    if not fits_broadcast(keys_df):
        df, _ = split_by_keys(
            df, keys_df, key, min(num_keys // _KEYS_PER_CELL + 1, _MAX_CELLS)
        )
    return skewed_join(df, keys_df, [key], "semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    Each key sets two bits in one of `num_cells` 64-bit cells. The cells are broadcast, so `df` is
    not shuffled.
    """
    cell_index = pmod(xxhash64(key), lit(num_cells)).alias("_cell")
    bitmask = expr(
        f"shiftleft(1L, hash({key}, 1) & 63) | shiftleft(1L, hash({key}, 2) & 63)"
    )
    bloom_filter = materialize(
        keys_df.groupBy(cell_index).agg(bit_or(bitmask).alias("_bits"))
    )
    joined_df = df.select("*", cell_index).join(
        broadcast(bloom_filter), "_cell", "left"
    )
    might_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.where(might_match).select(df.columns), joined_df.where(
        ~might_match
    ).select(df.columns)

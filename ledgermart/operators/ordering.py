"""Order-dependent operations that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from ledgermart.operators.skew import SkewedKeys, get_parallelism, shuffle_partitions
from ledgermart.sources.scratch import materialize

_NUMBERS_PER_CHUNK = 100_000


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` framed to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return `window` framed to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order`. Spark applies a group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def add_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **terms: Column,
) -> DataFrame:
    """Add a per-group running total column for each of `terms`, treating nulls as 0.

    A window sorts each group in a single task, so it is only used for groups smaller than half a
    partition; larger groups are summed in blocks. Ties are ordered arbitrarily. An empty `group`
    computes running totals over the whole DataFrame.
    """
    rows = rows.withColumns(
        {name: coalesce(term, lit(0)) for name, term in terms.items()}
    )
    if not group:
        return _cumulative_sum_by_block(rows, lit(0), order, list(terms))

    window = cumulative_window(Window.partitionBy(*group).orderBy(*order))
    running_totals = {name: F.sum(name).over(window) for name in terms}
    skewed_keys = SkewedKeys.find(rows, group)
    if skewed_keys is None:
        return rows.withColumns(running_totals)
    marked_df = skewed_keys.mark(rows)
    is_skewed = col("_parts") > 1
    windowed_df = marked_df.where(~is_skewed).drop("_parts").withColumns(running_totals)
    skewed_df = marked_df.where(is_skewed).drop("_parts")
    return windowed_df.union(
        _cumulative_sum_by_block(skewed_df, struct(*group), order, list(terms))
    )


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add global 1-based row numbers in the given order, using a single distributed sort."""
    blocks = materialize(
        _range_partition(rows, order)
        .sortWithinPartitions(*order)
        .withColumn("_position", monotonically_increasing_id())
    )
    block_stats = blocks.groupBy("_block").agg(count("*"), F.max("_position")).collect()
    offsets = [0] * (max((block for block, _, _ in block_stats), default=0) + 1)
    cumulative_count = 0
    for block, row_count, last_position in sorted(block_stats):
        cumulative_count += row_count
        offsets[block] = cumulative_count - last_position
    row_number = col("_position") + lit(offsets)[col("_block")]
    return blocks.select(*rows.columns, row_number.alias(name))


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode to one row per number from `first` to `last`, splitting long ranges across tasks."""
    chunk_start = explode(sequence(first, last, lit(_NUMBERS_PER_CHUNK)))
    chunks = rows.withColumn("_start", chunk_start).repartition(get_parallelism(rows))
    chunk_end = least(col("_start") + (_NUMBERS_PER_CHUNK - 1), col(last))
    return chunks.withColumn(name, explode(sequence("_start", chunk_end))).drop(
        "_start"
    )


def _range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order` into roughly equal blocks, identified by `_block`.

    Ties are broken by input partition ID, so tied rows are split too. The partition count is
    fixed; otherwise Spark would coalesce partitions of duplicates because they compress so well.
    The range bounds are sampled, so the result must be materialized before anything relies on them.
    """
    return (
        rows.withColumn("_block", spark_partition_id())
        .repartitionByRange(shuffle_partitions(rows), *order, "_block")
        .withColumn("_block", spark_partition_id())
    )


def _cumulative_sum_by_block(
    rows: DataFrame, group: Column, order: Sequence[Column | str], terms: list[str]
) -> DataFrame:
    """Compute running totals within each block, then add the group's total from preceding blocks."""
    blocks = materialize(
        _range_partition(rows.withColumn("_group", group), ["_group", *order])
    )
    block_totals = blocks.groupBy("_group", "_block").agg(
        *[F.sum(t).alias(t) for t in terms]
    )
    preceding_window = before(Window.partitionBy("_group").orderBy("_block"))
    dtypes = dict(block_totals.dtypes)
    offsets = [
        F.sum(t).over(preceding_window).cast(dtypes[t]).alias(f"_carried_{t}")
        for t in terms
    ]

    # At most one group crosses each block boundary, so there are fewer offset rows than partitions.
    offsets_df = broadcast(block_totals.select("_group", "_block", *offsets).dropna())
    block_window = cumulative_window(
        Window.partitionBy("_block", "_group").orderBy(*order)
    )
    running_totals = {
        t: F.sum(t).over(block_window) + coalesce(f"_carried_{t}", lit(0))
        for t in terms
    }
    return (
        blocks.repartitionById(shuffle_partitions(rows), "_block")
        .join(offsets_df, ["_group", "_block"], "left")
        .withColumns(running_totals)
        .select(rows.columns)
    )

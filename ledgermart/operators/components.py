"""Distributed connected components for graphs of any size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgermart.operators.skew import skewed_join
from ledgermart.sources.scratch import materialize, materialize_with_aggregates

_EDGE_COLUMNS = ["low", "high"]


def label_connected_components(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Assign a `label` to each non-isolated `node`; nodes share a label iff they are connected.

    `edges` has two node columns. Uses randomised contraction (Boegeholz, Brand and Todor, 2020):
    each node merges into the node with the minimum hash among itself and its neighbours, until no
    edges remain. This takes a logarithmic number of iterations even for a long path, and each one
    shrinks the graph. If given, `finalize` labels the remaining graph once it has at most
    `finalize_threshold` edges.
    """
    contractions = []
    while True:
        edges, (num_edges,) = materialize_with_aggregates(
            _normalize_edges(edges), count("*")
        )
        if num_edges <= finalize_threshold:
            break
        contractions.append(materialize(_select_leaders(edges, seed=len(contractions))))
        edges = _relabel(edges, _EDGE_COLUMNS, contractions[-1])

    labels = (materialize(finalize(edges)) if num_edges else edges).toDF(
        "node", "label"
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, ["label"], labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Make edges undirected, and remove self-loops and duplicates."""
    undirected_edges = edges.select(
        least(*edges.columns), greatest(*edges.columns)
    ).toDF(*_EDGE_COLUMNS)
    return undirected_edges.where(col("low") != col("high")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    low_hash, high_hash, leader_hash = (
        xxhash64(lit(seed), name) for name in (*_EDGE_COLUMNS, "leader")
    )
    endpoints = edges.select(
        explode(array(*_EDGE_COLUMNS)).alias("node"),
        when(low_hash < high_hash, col("low")).otherwise(col("high")).alias("leader"),
    )
    return endpoints.groupBy("node").agg(min_by("leader", leader_hash).alias("label"))


def _relabel(df: DataFrame, columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in `columns` with their labels, leaving unlabelled nodes unchanged."""
    relabelled_df = df
    for column in columns:
        lookup = labels.select("node", "label").toDF(column, "new_label")
        joined_df = skewed_join(relabelled_df, lookup, [column], "left", keys_from=df)
        relabelled_df = joined_df.withColumn(
            column, coalesce("new_label", column)
        ).drop("new_label")
    return relabelled_df

"""Graph analytics on accounts, with postings as edges from the debited to the credited account.

Postings are first aggregated into distinct edges. Each iteration's result is written to shared
storage, which truncates the lineage and survives executor loss. Every join spreads the edges of
high-degree accounts across many tasks to mitigate skew.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermart.functions.money import sum_or_zero
from ledgermart.operators.components import label_connected_components
from ledgermart.operators.sets import union_all
from ledgermart.operators.skew import get_parallelism, join_on, skewed_join
from ledgermart.sources.scratch import (
    ScratchFolder,
    ScratchTable,
    materialize,
    materialize_result,
    materialize_with_aggregates,
    scratch_scope,
)

_LINKS_PER_SHARD = 100_000
_EDGES_PER_PARTITION = 2_000_000


def account_clusters(postings: DataFrame) -> DataFrame:
    """Assign each account to a cluster: its connected component in the undirected posting graph."""
    edges = materialize(
        _to_undirected(_build_edges(postings)).groupBy("payer", "payee").count()
    )
    accounts = (
        _explode_endpoints(edges)
        .groupBy("account_rk")
        .agg(sum_or_zero(when(col("pays"), col("count"))).alias("postings"))
    )
    labels = label_connected_components(edges.select("payer", "payee")).toDF(
        "account_rk", "label"
    )
    labelled = accounts.join(labels, "account_rk", "left")
    members = materialize(labelled.withColumn("label", coalesce("label", "account_rk")))
    clusters = members.groupBy("label").agg(
        F.min("account_rk").alias("cluster_id"),
        F.count("*").alias("cluster_accounts"),
        F.sum("postings").alias("cluster_postings"),
    )
    return skewed_join(members.drop("postings"), materialize(clusters), ["label"]).drop(
        "label"
    )


def flow_rank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count.

    Scores of dangling nodes (no outgoing edges) are redistributed uniformly over all accounts.
    """
    edges = _build_edges(postings).where(col("payer") != col("payee"))
    edges = materialize(edges.groupBy("payer", "payee").count())
    out_weight = F.sum(when(col("pays"), col("count"))).alias("paid")
    num_shards = ceil(count_if("pays") / _LINKS_PER_SHARD).alias("shards")
    is_dangling = col("paid").isNull()
    accounts, (num_accounts, num_dangling) = materialize_with_aggregates(
        _explode_endpoints(edges).groupBy("account_rk").agg(out_weight, num_shards),
        F.count("*"),
        count_if(is_dangling),
    )

    uniform_score = 1 / max(num_accounts, 1)
    scores = accounts.withColumn("score", lit(uniform_score))
    dangling_mass = num_dangling * uniform_score
    sharded_edges = _shard_edges(edges, accounts).persist()
    folder = ScratchFolder(edges.sparkSession)
    try:
        for _ in range(iterations):
            score = (
                1 - damping + damping * dangling_mass
            ) * uniform_score + damping * col("received")
            previous_folder, folder = folder, ScratchFolder(edges.sparkSession)
            scores, (dangling_mass,) = materialize_with_aggregates(
                _propagate_scores(scores, sharded_edges).select(
                    *accounts.columns, score.alias("score")
                ),
                sum_or_zero(when(is_dangling, col("score"))),
                into=folder,
            )
            previous_folder.discard()
    finally:
        sharded_edges.unpersist()
    return scores.select("account_rk", "score")


def trace_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find the registered accounts that funds from unregistered accounts could have reached.

    Posting dates along a path must be non-decreasing. Iteration n finds the accounts reached
    earlier in n hops than in fewer, and only those form the next iteration's frontier.
    """
    return materialize_result(
        postings.sparkSession, lambda: _find_reachable_accounts(postings, accounts)
    )


def circular_flows(postings: DataFrame) -> DataFrame:
    """Find same-day posting cycles through three accounts, listed from the smallest account key.

    Each cycle is enumerated from its lowest-degree account, following only edges to higher-degree
    ones. This avoids a Cartesian product of a high-degree account's payers and payees.
    """
    valid_edges = _build_edges(postings.where(col("debet_amount") > 0)).where(
        col("payer") != col("payee")
    )
    ranked_edges = edges = materialize(
        valid_edges.groupBy("oper_date", "payer", "payee").count()
    )
    degrees = materialize(
        _explode_endpoints(edges)
        .groupBy("oper_date", "account_rk")
        .agg(
            F.count("*").alias("degree"),
            (F.min("pays") != F.max("pays")).alias("passes_on"),
        )
        .where("passes_on")
    )
    for endpoint in ("payer", "payee"):
        degree_rank = struct("degree", "account_rk").alias(f"{endpoint}_standing")
        endpoint_ranks = degrees.select(
            "oper_date", col("account_rk").alias(endpoint), degree_rank
        )
        ranked_edges = skewed_join(
            ranked_edges, endpoint_ranks, ["oper_date", endpoint], keys_from=edges
        )
    rank_increases = (col("payer_standing") < col("payee_standing")).alias("rises")
    ranked_edges = materialize(
        ranked_edges.select("oper_date", "payer", "payee", "count", rank_increases)
    )

    def alias_edges(df: DataFrame, payer: str, payee: str) -> DataFrame:
        return df.drop("rises").toDF("oper_date", payer, payee, f"from_{payer}")

    outgoing = alias_edges(ranked_edges.where("rises"), "x", "y")
    incoming = alias_edges(ranked_edges.where("not rises"), "z", "x")
    wedges = outgoing.join(incoming, ["oper_date", "x"])
    cycles = skewed_join(
        wedges, alias_edges(ranked_edges, "y", "z"), ["oper_date", "y", "z"]
    )
    unrolled_cycle = array("x", "y", "z", "x", "y")
    start_index = array_position(unrolled_cycle, least("x", "y", "z")).cast("int") - 1
    counts = [col(f"from_{name}") for name in "xyz"]
    return cycles.select(
        "oper_date",
        *[
            unrolled_cycle[start_index + i].alias(f"account_{name}")
            for i, name in enumerate("abc")
        ],
        sum(counts).alias("postings"),
        least(*counts).alias("rounds"),
    )


def _find_reachable_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Run a temporal BFS on edges partitioned once by payer, each listing its posting dates."""
    valid_edges = _build_edges(postings.where(col("debet_amount") > 0)).where(
        col("payer") != col("payee")
    )
    days = collect_set("oper_date").alias("days")
    account_pairs = materialize(valid_edges.groupBy("payer", "payee").agg(days))
    registered = materialize(accounts.select("account_rk").distinct())
    # Unregistered accounts are the sources, so edges into them cannot yield an earlier arrival.
    edges = materialize(
        skewed_join(account_pairs, registered.toDF("payee"), ["payee"], "semi")
    )
    num_shards = ceil(F.count("*") / _LINKS_PER_SHARD).alias("shards")
    payers = materialize(
        edges.groupBy(col("payer").alias("account_rk")).agg(num_shards)
    )
    edges = materialize(
        skewed_join(edges, payers.toDF("payee", "its_shards"), ["payee"], "left")
    )

    frontier_edges = skewed_join(edges, registered.toDF("payer"), ["payer"], "anti")
    frontier_edges = frontier_edges.withColumn("arrival", array_min("days"))
    schema = "payee bigint, since date, its_shards bigint, hops bigint"
    visited = ScratchTable(edges.sparkSession, schema)
    sharded_edges = _shard_edges(edges, payers).persist()
    try:
        for hops in count(1):
            with scratch_scope(edges.sparkSession):
                earlier_arrivals = _earlier_arrivals(frontier_edges, visited.read())
                frontier, frontier_size = visited.add(
                    earlier_arrivals.withColumn("hops", lit(hops).cast("bigint"))
                )
            if frontier_size == 0:
                break
            shard = explode(sequence(lit(0), col("its_shards") - 1)).alias("shard")
            senders = frontier.select(col("payee").alias("payer"), shard, "since")
            arrival = array_min(F.filter("days", lambda day: day >= col("since")))
            frontier_edges = sharded_edges.join(senders, ["payer", "shard"]).withColumn(
                "arrival", arrival
            )
    finally:
        sharded_edges.unpersist()

    aggregations = F.min("since").alias("first_reached_on"), F.min("hops").alias(
        "min_hops"
    )
    return visited.read().groupBy(col("payee").alias("account_rk")).agg(*aggregations)


def _earlier_arrivals(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Return arrivals that are new or earlier than in `visited`, checking only `edges`' payees."""
    arrivals = edges.groupBy("payee", "its_shards").agg(F.min("arrival").alias("since"))
    arrivals = materialize(arrivals.where(isnotnull("since")))
    known_arrivals = visited.join(arrivals, "payee", "semi").select(
        "payee", col("since").alias("known")
    )
    return join_on(
        arrivals, known_arrivals, ["payee"], "anti", col("known") <= col("since")
    )


def _shard_edges(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Partition edges once for all iterations, salting high-degree payers across their `shards`.

    Spark does not coalesce the partitions of cached data, so the count is set explicitly.
    """
    num_partitions = max(get_parallelism(edges), edges.count() // _EDGES_PER_PARTITION)
    shard_counts = accounts.select(col("account_rk").alias("payer"), "shards")
    return (
        skewed_join(edges, shard_counts, ["payer"])
        .select(*edges.columns, pmod(xxhash64("payee"), "shards").alias("shard"))
        .repartition(num_partitions, "payer", "shard")
        .sortWithinPartitions("payer", "shard")
    )


def _propagate_scores(scores: DataFrame, sharded_edges: DataFrame) -> DataFrame:
    """Sum each account's incoming score contributions as `received`, without reshuffling edges.

    Scores are never broadcast, since that would collect them on the driver in every iteration.
    """
    outgoing_scores = scores.where(col("paid").isNotNull()).select(
        col("account_rk").alias("payer"),
        explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
        (col("score") / col("paid")).alias("per_posting"),
    )
    contributions = sharded_edges.join(
        outgoing_scores.hint("merge"), ["payer", "shard"]
    ).select(
        col("payee").alias("account_rk"),
        (col("count") * col("per_posting")).alias("received"),
    )
    account_attributes = [F.max(name).alias(name) for name in ("paid", "shards")]
    by_account = union_all([scores, contributions]).groupBy("account_rk")
    return by_account.agg(
        *account_attributes, sum_or_zero("received").alias("received")
    )


def _build_edges(postings: DataFrame) -> DataFrame:
    edges = postings.select("oper_date", "debet_account_rk", "credit_account_rk")
    return edges.toDF("oper_date", "payer", "payee")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ["payer", "payee"]
    return edges.select(least(*endpoints), greatest(*endpoints)).toDF(*endpoints)


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, with `pays` true for the payer."""
    endpoints = [
        struct(
            col(endpoint).alias("account_rk"), lit(endpoint == "payer").alias("pays")
        )
        for endpoint in ("payer", "payee")
    ]
    return edges.select("*", inline(array(*endpoints)))

"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odoflow.operators.lookup import lookup_join
from odoflow.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` linked to another by the bigint edges (`a`, `b`).

    Each iteration maps every node to the node with the lowest hash among itself and its neighbors.
    This removes a constant fraction of the nodes regardless of graph shape, so a chain of n nodes
    takes about log n iterations, and a high-degree node costs only a partial aggregate. Each
    iteration is materialized, and the loop ends when no edges remain.
    """
    leader_mappings = []
    edges = _materialize_distinct_edges(edges)
    while not edges.isEmpty():
        leaders = materialize(
            _select_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, leaders.toDF(endpoint, "leader"), endpoint
            ).withColumn(endpoint, F.col("leader"))
            edges = edges.drop("leader")
        edges = _materialize_distinct_edges(edges)

    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        joined = lookup_join(
            leaders, labels.toDF("leader", "component"), "leader", how="left"
        )
        component = F.coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component), "components")
    return labels


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    ordered = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    return (
        edges.withColumn("node", endpoints)
        .withColumn("candidate", endpoints)
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader")
        )
    )

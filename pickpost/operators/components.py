"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpost import limits
from pickpost.functions.frames import aggregate
from pickpost.operators.joins import lookup
from pickpost.storage.scratch import materialize


def connected_components(
    nodes: DataFrame, links: DataFrame, task_links: int | None = None
) -> DataFrame:
    """Return each integer ``node`` with its ``component`` (minimum node id) and the component's ``size``.

    ``links`` is an edge list with columns ``a`` and ``b``. Each iteration contracts nodes into a
    pseudo-randomly chosen neighbour and removes a constant fraction of them, so even a long chain takes
    a logarithmic number of iterations. Once at most ``task_links`` edges remain (default:
    ``limits.ROWS_PER_TASK``), a single task labels the remaining graph.
    """
    links = _deduplicate_edges(links)
    contractions: list[DataFrame] = []
    max_edges = (
        limits.ROWS_PER_TASK.of(links.sparkSession)
        if task_links is None
        else task_links
    )
    while links.count() > max_edges:
        leaders = materialize(_choose_leaders(links, seed=len(contractions)))
        contractions.append(leaders)
        links = lookup(links, leaders.toDF("a", "a_leader"), ["a"])
        links = lookup(links, leaders.toDF("b", "b_leader"), ["b"])
        links = _deduplicate_edges(links.selectExpr("a_leader AS a", "b_leader AS b"))

    schema = "node bigint, component bigint, size bigint"
    labelled_df = links.groupBy(F.lit("all")).applyInArrow(label_graph, schema)
    if contractions:
        labelled_df = _propagate_labels(
            labelled_df.selectExpr("node", "component AS label"), contractions
        )
    return nodes.join(labelled_df, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def label_graph(links: pa.Table) -> pa.Table:
    """Label the components of an in-memory graph using union-find with path compression."""
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.table(
        {"node": nodes, "component": nodes[root], "size": np.bincount(root)[root]}
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    canonical_edges = links.filter("a != b").selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    return materialize(canonical_edges.distinct())


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    priority_exprs = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS node)"
        for endpoint in "ab"
    )
    candidates = links.selectExpr(
        "explode(array(a, b)) AS node", f"least({priority_exprs}) AS lot"
    )
    return aggregate(candidates, ["node"], "min(lot).node AS leader")


def _propagate_labels(labels: DataFrame, contractions: list[DataFrame]) -> DataFrame:
    """Propagate each leader's label to its contracted nodes, then attach component ids and sizes."""
    for leaders in reversed(contractions):
        joined_df = lookup(leaders, labels.toDF("leader", "label"), ["leader"], "left")
        labels = materialize(
            joined_df.selectExpr("node", "coalesce(label, leader) AS label")
        )
    components = aggregate(
        labels, ["label"], "min(node) AS component", "count(*) AS size"
    )
    return lookup(labels, components, ["label"])

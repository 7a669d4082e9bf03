"""Clusters of strongly correlated items, and diversified recommendations with at most one item per cluster."""

from pyspark.sql import DataFrame

from pickpost.concurrency import alongside
from pickpost.functions.expressions import double, score_key
from pickpost.operators.components import connected_components
from pickpost.operators.matrix.items import ItemMatrix
from pickpost.operators.matrix.ratings import RatingMatrix
from pickpost.operators.recommend.lists import recommend_top_items
from pickpost.sources.catalogue import Catalogue

# Items with at least this correlation belong to the same cluster.
CLUSTER_CORRELATION_THRESHOLD = 0.3


def cluster_items(
    model: ItemMatrix,
    catalogue: Catalogue,
    threshold: float = CLUSTER_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Cluster items into connected components of strong correlations, each identified by its first item."""
    return catalogue.label(
        _assign_clusters(model, catalogue, threshold),
        item="item_id",
        family="cluster_id",
    )


def recommend_diverse_items(
    model: ItemMatrix,
    matrix: RatingMatrix,
    count: int = 10,
    threshold: float = CLUSTER_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Return each user's top ``count`` recommendations, keeping only the highest-ranked item per cluster.

    ``list_rank`` is the item's rank in the full list, before deduplicating by cluster.
    """
    with alongside(matrix.spark, model.prepare):
        clusters = _assign_clusters(model, matrix.catalogue, threshold).select(
            "item", "family"
        )
    lists = recommend_top_items(model, matrix.vectors).selectExpr(
        "*", "items AS families"
    )
    lists = matrix.catalogue.map_lists(lists, "families", ["user_id"], clusters)
    top_clusters = f"slice(array_distinct(families), 1, {count})"
    exploded = lists.selectExpr("*", f"posexplode({top_clusters}) AS (place, family)")
    position = "int(array_position(families, family))"
    recs = exploded.selectExpr(
        "user_id",
        "place + 1L AS rank",
        f"element_at(items, {position}) AS item",
        "family",
        f"bigint({position}) AS list_rank",
        f"element_at(scores, {position}) AS score",
    )
    return matrix.catalogue.label(recs, item="item_id", family="cluster_id")


def _assign_clusters(
    model: ItemMatrix, catalogue: Catalogue, threshold: float
) -> DataFrame:
    edges = model.cells.filter(
        f"{score_key('value')} >= {score_key(double(threshold))}"
    )
    nodes = catalogue.items.selectExpr("bigint(item) AS node")
    clusters = connected_components(nodes, edges.selectExpr("i AS a", "j AS b"))
    return clusters.selectExpr(
        "int(node) AS item", "int(component) AS family", "size AS cluster_size"
    )

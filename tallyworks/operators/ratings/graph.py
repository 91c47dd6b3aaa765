"""Algorithms on the bipartite user-item graph, where each finite rating is an edge."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.kernels.graph import follow_losses
from tallyworks.operators.components import component_labels, relabel
from tallyworks.operators.joins import (
    broadcast_if_small,
    estimate_fixed_width_bytes,
    prepare_for_skew_join,
)
from tallyworks.operators.ratings.selection import (
    USER_ITEM_KEY,
    ENTITY_TYPES,
    unpivot_entities,
    filter_finite_ratings,
    select_entity_type,
)
from tallyworks.storage.scratch import materialize, scratch_path, scratch_scope

_ITERATIONS_PER_CHECKPOINT = 2
# A node is low-degree if its degree is below this multiple of the minimum degree.
_LOW_DEGREE_FACTOR = 4
_LOW_DEGREE_EDGES_PER_TASK = 2_000_000


def _build_edges(ratings: DataFrame) -> DataFrame:
    return filter_finite_ratings(ratings).select(USER_ITEM_KEY)


def _find_nodes_to_prune(
    edges: DataFrame, low_degree_nodes: DataFrame, n_low_degree: int, min_degree: int
) -> DataFrame:
    """Return the nodes below ``min_degree``, plus those that their removal pushes below it.

    Long removal cascades run through low-degree nodes. Each task propagates them within a bounded
    partition of the edges between those nodes, which avoids a full edge scan for every step.
    """
    excess_degree = F.col("n_links") - min_degree
    for entity_type in ENTITY_TYPES:
        nodes = select_entity_type(
            low_degree_nodes, entity_type, excess_degree.alias(f"{entity_type}_spare")
        )
        lookup = broadcast_if_small(nodes, estimate_fixed_width_bytes(n_low_degree, 2))
        edges = edges.join(lookup, f"{entity_type}_id")
    max_edges = n_low_degree * _LOW_DEGREE_FACTOR * min_degree / 2
    partitioned_edges = edges.repartitionByRange(
        math.ceil(max_edges / _LOW_DEGREE_EDGES_PER_TASK), "item_id"
    )
    cascaded_removals = partitioned_edges.mapInArrow(
        follow_losses, "side string, id bigint"
    )
    return (
        low_degree_nodes.filter(excess_degree < 0)
        .select("side", "id")
        .union(cascaded_removals)
    )


def k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Find the k-core: the largest subgraph whose nodes all have at least ``min_degree`` edges.

    Returns ``(side, id, n_links)``. Nodes below the minimum degree are pruned until none remain,
    with no iteration limit.
    """
    result_path = scratch_path(ratings.sparkSession, "core")
    is_below_min = F.col("n_links") < min_degree
    is_low_degree = F.col("n_links") < _LOW_DEGREE_FACTOR * min_degree
    with scratch_scope():
        edges = materialize(_build_edges(ratings).distinct())
        for iteration in count(1):
            degrees = materialize(
                unpivot_entities(edges)
                .groupBy("side", "id")
                .agg(F.count("*").alias("n_links"))
            )
            n_below_min, n_low_degree = degrees.agg(
                F.count_if(is_below_min), F.count_if(is_low_degree)
            ).first()
            if n_below_min == 0:
                return materialize(degrees, result_path)
            low_degree_nodes = degrees.filter(is_low_degree)
            pruned_nodes = materialize(
                _find_nodes_to_prune(
                    edges, low_degree_nodes, n_low_degree, min_degree
                ).distinct()
            )
            for entity_type in ENTITY_TYPES:
                pruned_ids = broadcast_if_small(
                    select_entity_type(pruned_nodes, entity_type),
                    estimate_fixed_width_bytes(n_low_degree, 1),
                )
                edges = edges.join(pruned_ids, f"{entity_type}_id", "left_anti")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                edges = materialize(edges)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Assign each user and item to its connected component.

    Returns ``(side, id, component_id, n_users, n_items)``, where ``component_id`` is the smallest
    user id in the component. Factor model scores across components are meaningless.
    """
    result_path = scratch_path(ratings.sparkSession, "components")
    with scratch_scope():
        edges = _build_edges(ratings)
        # Contract each user into one of their items to get an item-only graph.
        user_labels = materialize(
            edges.groupBy("user_id").agg(F.min("item_id").alias("label"))
        )
        item_edges = edges.join(broadcast_if_small(user_labels), "user_id").select(
            "label", "item_id"
        )
        labels = component_labels(item_edges.toDF("a", "b"))
        users = user_labels.selectExpr("'user' AS side", "user_id AS id", "label")
        items = edges.selectExpr(
            "'item' AS side", "item_id AS id", "item_id AS label"
        ).distinct()
        nodes = materialize(relabel(users.union(items), "label", labels), result_path)
    is_user = F.col("side") == "user"
    component_sizes = nodes.groupBy("label").agg(
        F.min(F.when(is_user, F.col("id"))).alias("component_id"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )
    return nodes.join(prepare_for_skew_join(component_sizes), "label").drop("label")

"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import broadcast_if_small, estimate_fixed_width_bytes
from tallyworks.storage.scratch import materialize

# Reusing a ranking for a few passes collapses stars and cliques; reseeding shortens long chains.
_PASSES_PER_RANKING = 3


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through a ``(node, label)`` lookup, leaving unmatched values unchanged."""
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(normalized.filter(F.col("a") != F.col("b")).distinct())


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for edges ``(a, b)``, labelling each component with a member's id.

    Each pass contracts the graph by mapping every node to the one with the lowest hash among itself
    and its neighbours. The number of passes is logarithmic even for a long chain
    (Bögeholz, Brand and Todor, 2020), and high-degree nodes are partially aggregated before the
    shuffle. Nodes with only self-loops are omitted.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while n_edges := edges.count():
        seed = F.lit(len(mappings) // _PASSES_PER_RANKING)
        a_rank, b_rank = (F.xxhash64(seed, endpoint) for endpoint in ("a", "b"))
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(a_rank < b_rank, F.col("a")).otherwise(F.col("b")).alias("label"),
            F.least(a_rank, b_rank).alias("rank"),
        )
        mapping = materialize(
            candidates.groupBy("node").agg(F.min_by("label", "rank").alias("label"))
        )
        n_bytes = estimate_fixed_width_bytes(2 * n_edges, 2)
        mappings.append((mapping, n_bytes))
        lookup = broadcast_if_small(mapping, n_bytes)
        edges = _deduplicate_edges(relabel(relabel(edges, "a", lookup), "b", lookup))
    labels, n_bytes = mappings.pop() if mappings else (edges.toDF("node", "label"), 0)
    for mapping, mapping_bytes in reversed(mappings):
        labels = relabel(mapping, "label", broadcast_if_small(labels, n_bytes))
        n_bytes = mapping_bytes
    return labels

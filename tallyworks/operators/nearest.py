"""Top-k nearest neighbour search by dot product, without a full cross join.

Targets are partitioned into cells, and each query probes only a subset of them.

Each task multiplies a bounded block of a cell's queries (``slice``) by a bounded block of its
targets (``piece``) and returns only the top matches per query. Apart from a few rows per cell,
neither side is broadcast or collected.

The inputs are ``(query_id, vector)``, ``(target_id, vector)`` and the ``(query_id, target_id)``
pairs to exclude. They are read more than once, so they should be materialized or cheap to compute.
The result is ``(query_id, target_id, score, position)``, with ties broken by lowest target id.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.kernels.dense import (
    fit_centroids,
    find_nearest_centroids,
    find_nearest_centroid,
    top_dot_products,
)
from tallyworks.functions.numbers import hash_bucket
from tallyworks.operators.ranking import top_per_group, with_global_row_number
from tallyworks.storage.scratch import materialize

# Caps the size of every per-cell table that this module collects or broadcasts.
MAX_CELLS = 16_384
_MIN_QUERIES_PER_TASK = 2_000
_FIRST_CELL, _CELL_GROWTH = 64, 4
_SAMPLE_PER_CELL = 32


@dataclass(frozen=True)
class TaskSize:
    """Approximate maximum number of targets and queries per task. Does not affect the result."""

    targets: int = 10_000
    queries: int = 200_000


def _explode_partition_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _search_cells(
    probes: DataFrame, targets: DataFrame, excluded: DataFrame, k: int, size: TaskSize
) -> DataFrame:
    """Return the top ``k`` matches per target block for each query and ``cell`` in ``probes``."""
    parallelism = targets.sparkSession.sparkContext.defaultParallelism
    n = F.count("*")
    min_slices = F.least(F.ceil(n / _MIN_QUERIES_PER_TASK), F.lit(parallelism))
    n_slices = F.greatest(F.ceil(n / size.queries), min_slices).cast("int")
    n_pieces = F.ceil(n / size.targets).cast("int")
    query_block_counts = F.broadcast(
        probes.groupBy("cell").agg(n_slices.alias("n_slices"))
    )
    target_block_counts = F.broadcast(
        targets.groupBy("cell").agg(n_pieces.alias("n_pieces"))
    )

    bucketed_targets = targets.join(target_block_counts, "cell").withColumn(
        "piece", hash_bucket(F.col("n_pieces"), "target_id")
    )
    # Collect exclusions per target block so that the block size bounds each array.
    block_exclusions = (
        excluded.join(
            bucketed_targets.select("target_id", "cell", "piece"), "target_id"
        )
        .groupBy("query_id", "cell", "piece")
        .agg(F.collect_set("target_id").alias("excluded"))
    )
    task_key = ["cell", "piece", "slice"]
    task_queries = (
        probes.join(target_block_counts, "cell")
        .withColumn("piece", _explode_partition_ids("n_pieces"))
        .join(block_exclusions, ["query_id", "cell", "piece"], "left")
        .join(query_block_counts, "cell")
        .withColumn("slice", hash_bucket(F.col("n_slices"), "query_id"))
        .select(*task_key, "query_id", "vector", "excluded")
    )
    # Targets are replicated to every query block, so repartition first to parallelize the explode.
    task_targets = (
        bucketed_targets.repartition(parallelism, "target_id")
        .join(query_block_counts, "cell")
        .withColumn("slice", _explode_partition_ids("n_slices"))
        .select(*task_key, "target_id", "vector")
    )
    return (
        task_queries.groupBy(task_key)
        .cogroup(task_targets.groupBy(task_key))
        .applyInArrow(
            lambda query_block, target_block: top_dot_products(
                query_block, target_block, k
            ),
            "query_id bigint, target_id bigint, score double",
        )
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], [F.desc("score"), "target_id"], k)


def top_k_by_dot_product(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    k: int,
    size: TaskSize = TaskSize(),
) -> DataFrame:
    """Return the exact top ``k`` targets per query by dot product, for vectors of any norm.

    A dot product is at most the product of the norms (Teflioudi, Gemulla and Mykytiuk, 2015). The
    first cell holds the few highest-norm targets and sets a score threshold for each query. The
    remaining cells grow in size and are searched only if their maximum norm allows such a score.
    """
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    ranked = with_global_row_number(
        targets.withColumn("length", norm), [F.desc("length"), "target_id"]
    )
    cell = F.floor(
        F.log(
            float(_CELL_GROWTH),
            F.col("position") * (_CELL_GROWTH - 1) / _FIRST_CELL + 1,
        )
    )
    targets = materialize(ranked.withColumn("cell", cell.cast("int")))
    initial_matches = _search_cells(
        queries.withColumn("cell", F.lit(0)), targets, excluded, k, size
    )
    initial_matches = materialize(_top_k_per_query(initial_matches, k))
    thresholds = initial_matches.filter(F.col("position") == k).selectExpr(
        "query_id", "score AS to_beat"
    )

    max_norms = (
        targets.filter("cell > 0").groupBy("cell").agg(F.max("length")).collect()
    )
    # Add a small tolerance so that rounding errors cannot prune a tied score.
    padded_norm = F.col("length") * (1 + 1e-9)
    cells = F.array(
        *(
            F.when(padded_norm * max_norm >= F.col("to_beat"), cell)
            for cell, max_norm in max_norms
        )
    )
    probes = (
        queries.withColumn("length", norm)
        .join(thresholds, "query_id", "left")
        .fillna(-math.inf, ["to_beat"])
        .select(
            "query_id",
            "vector",
            F.explode(F.array_compact(cells.cast("array<int>"))).alias("cell"),
        )
    )
    remaining_matches = _search_cells(materialize(probes), targets, excluded, k, size)
    return _top_k_per_query(
        initial_matches.drop("position").unionByName(remaining_matches), k
    )


def approx_top_k_by_cosine(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    k: int,
    size: TaskSize = TaskSize(),
    n_probes: int = 12,
) -> DataFrame:
    """Return the approximate top ``k`` targets by cosine similarity, for unit or zero vectors.

    The n targets form about sqrt(n) cells, with centroids fitted to a deterministic sample of 32
    targets per cell. Each query probes its ``n_probes`` nearest cells, and more if those hold at
    most ``k`` targets. Recall exceeds 90% in ten dimensions.
    """
    n_cells = min(math.isqrt(targets.count()), MAX_CELLS)
    if not n_cells:
        return _top_k_per_query(excluded.limit(0).withColumn("score", F.lit(0.0)), k)
    sample = (
        targets.orderBy(F.xxhash64("target_id"))
        .limit(_SAMPLE_PER_CELL * n_cells)
        .toArrow()
    )
    centroids = fit_centroids(sample["vector"], n_cells)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return find_nearest_centroid(vectors, centroids)

    targets = materialize(targets.withColumn("cell", assign_cell("vector")))
    counts = dict(targets.groupBy("cell").count().collect())
    cell_sizes = np.array([counts.get(cell, 0) for cell in range(n_cells)])

    @F.arrow_udf("array<int>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        return find_nearest_centroids(vectors, centroids, cell_sizes, n_probes, k + 1)

    query_cells = materialize(queries.withColumn("cells", find_probe_cells("vector")))
    probes = query_cells.select("query_id", "vector", F.explode("cells").alias("cell"))
    return _top_k_per_query(_search_cells(probes, targets, excluded, k, size), k)

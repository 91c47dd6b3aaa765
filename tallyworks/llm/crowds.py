"""Compute exact link counts within near-duplicate clusters without creating a row per pair.

A cluster is the subset of a group that is close to the group's pivot. Two members whose slack
values (see ``kernels.differences``) sum to zero or more are guaranteed to be linked, and are
counted with a cumulative sum. The remaining pairs are compared by their shingle differences from
the pivot, in bounded-size tiles.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.batches import map_batches
from tallyworks.llm.kernels import differences, signatures
from tallyworks.operators.joins import broadcast_if_small, prepare_for_skew_join
from tallyworks.storage.scratch import materialize

_MEMBERS_PER_TILE = 1000
# When sizing tiles, this many differences count as one additional member.
_DIFFERENCES_PER_MEMBER = 500

_MEMBER = pa.schema(
    {
        "label": pa.int64(),
        "node": pa.int64(),
        "n_rows": pa.int64(),
        "slack": pa.int64(),
        "differences": pa.list_(pa.binary()),
    }
)


def find_cluster_members(
    candidates: DataFrame, size: int, threshold_percent: int
) -> DataFrame:
    """Return candidates whose ``text`` is close to their ``pivot`` text.

    The cutoff is twice the maximum Jaccard distance allowed for a link.
    """

    def compare_to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(signatures.exact_shingles, size=size)
        )
        for batch in batches:
            members = []
            for row in batch.to_pylist():
                pivot_shingles = get_shingles(row.pop("pivot"))
                text_shingles = get_shingles(row.pop("text"))
                symmetric_diff = text_shingles ^ pivot_shingles
                n_union = (
                    len(text_shingles) + len(pivot_shingles) + len(symmetric_diff)
                ) // 2
                if 100 * len(symmetric_diff) <= 2 * (100 - threshold_percent) * n_union:
                    row["slack"] = differences.slack(
                        len(text_shingles), len(symmetric_diff), threshold_percent
                    )
                    members.append(
                        row
                        | {
                            "differences": [
                                b" ".join(shingle) for shingle in symmetric_diff
                            ]
                        }
                    )
            yield pa.RecordBatch.from_pylist(members, _MEMBER)

    input_df = candidates.select("label", "node", "n_rows", "text", "pivot")
    return map_batches(input_df, compare_to_pivot, from_arrow_schema(_MEMBER))


def _count_guaranteed_links(members: DataFrame) -> DataFrame:
    available_slack = members.selectExpr("label", "slack AS level", "n_rows")
    required_slack = members.selectExpr("label", "-slack AS level", "0")
    level_counts = (
        available_slack.union(required_slack)
        .groupBy("label", "level")
        .agg(F.sum("n_rows").alias("n"))
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("label").orderBy(F.desc("level"))
    )
    neighbor_counts = level_counts.select(
        "label", (-F.col("level")).alias("slack"), cumulative_count.alias("n")
    )
    return members.join(
        prepare_for_skew_join(neighbor_counts), ["label", "slack"]
    ).selectExpr("node", "n - if(slack >= 0, n_rows, 0) AS n_links")


def _count_borderline_links(members: DataFrame, threshold_percent: int) -> DataFrame:
    def count_tile_links(
        negative_slack_members: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        return differences.count_borderline_links(
            negative_slack_members, candidates, threshold_percent
        )

    member_weight = 1 + F.size("differences") / _DIFFERENCES_PER_MEMBER
    has_negative_slack = F.col("slack") < 0
    cluster_stats = members.groupBy("label").agg(
        F.min("slack").alias("least"),
        F.ceil(
            F.sum(F.when(has_negative_slack, member_weight)) / _MEMBERS_PER_TILE
        ).alias("n_down"),
        F.ceil(F.sum(member_weight) / _MEMBERS_PER_TILE).alias("n_across"),
    )
    borderline_clusters = broadcast_if_small(
        materialize(cluster_stats.where("least < 0"))
    )
    borderline_members = materialize(
        members.join(borderline_clusters, "label").where("slack + least < 0")
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), F.col(f"n_{hash_axis}"))
        )
        replicated_df = bucketed_df.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1)),
        )
        columns = [*_MEMBER.names, "down", "across"]
        return (
            replicated_df.select(columns)
            .toDF(*columns)
            .groupBy("label", "down", "across")
        )

    negative_slack_tiles = group_by_tile(
        borderline_members.where(has_negative_slack), "down", "across"
    )
    candidate_tiles = group_by_tile(borderline_members, "across", "down")
    return negative_slack_tiles.cogroup(candidate_tiles).applyInArrow(
        count_tile_links, "node bigint, n_links bigint"
    )


def count_cluster_links(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Return partial ``(node, n_links)`` counts that sum to each node's neighbors' ``n_rows``."""
    return _count_guaranteed_links(members).union(
        _count_borderline_links(members, threshold_percent)
    )

"""Exact Jaccard similarity join that groups documents by their word shingle sets.

1. Order shingles with a frequency sketch and reduce each text to its prefix signatures (see
   ``kernels.signatures``). Deduplicate identical sets.
2. Bucket sets of similar size that share a signature. Only sets in the same bucket can match.
3. Compare each bucket's members with its most typical member. This resolves a large group of
   near-duplicates with one comparison per member.
4. Compare unresolved members with the rest of their buckets, best candidates first.
5. If link counts are requested, count links among near-duplicates in bulk (see ``crowds``).

The size, prefix position and bitmap filters produce no false negatives. Every link is verified
against the exact shingles.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import document_key, text_hash, row_struct, normalized_text
from tallyworks.llm.counters import count_cells
from tallyworks.llm.crowds import count_cluster_links, find_cluster_members
from tallyworks.llm.kernels import signatures
from tallyworks.llm.kernels.texts import rebatch_by_size
from tallyworks.operators.components import component_labels, relabel
from tallyworks.operators.joins import (
    broadcast_if_small,
    estimate_fixed_width_bytes,
    prepare_for_skew_join,
)
from tallyworks.operators.ranking import top_per_group
from tallyworks.storage.scratch import materialize, scratch_path, scratch_scope

_MEMBERS_PER_SLICE = 1000
# Growth factor for the number of candidates verified per set in each pass.
_PARTNER_GROWTH = 8

_PROFILE = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n": pa.int64(),
        "fingerprint": pa.binary(),
        "typicality": pa.float64(),
        "bitmap": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "missing": pa.list_(pa.int64()),
    }
)


def _as_lookup_table(df: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Mark a materialized DataFrame of numeric columns for broadcast if it is small enough."""
    return broadcast_if_small(
        df, estimate_fixed_width_bytes(df.count(), n_columns or len(df.columns))
    )


def _build_profiles(
    texts: DataFrame, size: int, min_percent: int, sketch_bits: int
) -> DataFrame:
    """Build one shingle profile per input row, with a unique id in ``node``."""
    if size < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and min_percent must be from 1 to 100"
        )

    def get_sketch_cells(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> 16).view(np.int64) & ((1 << sketch_bits) - 1)

    def get_batch_cells(batch: pa.Array) -> list[np.ndarray]:
        return [
            get_sketch_cells(np.concatenate(list(signatures.shingle_sets(batch, size))))
        ]

    counts = count_cells(texts, get_batch_cells, 1 << sketch_bits)
    sketch = texts.sparkSession.sparkContext.broadcast(
        signatures.frequency_levels(counts)
    )

    def build_profile(shingles: np.ndarray) -> tuple:
        levels = sketch.value[get_sketch_cells(shingles)]
        prefix, missing = signatures.prefix_signatures(shingles, levels, min_percent)
        fingerprint = hashlib.blake2b(shingles, digest_size=16).digest()
        typicality = int(levels.sum()) / max(len(levels), 1)
        bitmap = signatures.parity_bitmap(shingles)
        return (
            len(shingles),
            fingerprint,
            typicality,
            bitmap,
            prefix.view(np.int64),
            missing,
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_size(batches):
            columns = zip(
                *map(build_profile, signatures.shingle_sets(chunk["text"], size))
            )
            yield pa.record_batch(
                [chunk["doc_id"], chunk["text_hash"], *columns], schema=_PROFILE
            )

    profiles = map_batches(texts, profile_batches, from_arrow_schema(_PROFILE))
    return materialize(profiles.withColumn("node", F.monotonically_increasing_id()))


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return ``(node, first)``, mapping each duplicate to the lowest node with the same set."""
    first_nodes = sets.groupBy("fingerprint").agg(
        F.min("node").alias("first"), F.count("*").alias("k")
    )
    duplicates = sets.join(
        prepare_for_skew_join(first_nodes.where("k > 1")), "fingerprint"
    )
    return materialize(duplicates.where("node <> first").select("node", "first"))


def _shared_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(signature, node, missing)`` for signatures that a set of similar size may share.

    Similar sets fall in the same or adjacent size classes. Each class is one bit of a 64-bit mask,
    so a single aggregation both counts a signature and collects its classes.
    """
    size_class = (
        F.floor(F.log("n") / math.log(101 / min_percent))
        .cast("int")
        .alias("size_class")
    )
    class_bit, *neighbour_bits = (
        F.expr(f"shiftleft(1L, size_class + {step})") for step in (0, -1, 1)
    )
    postings = sets.select(
        "node", size_class, F.inline(F.arrays_zip("signature", "missing"))
    )
    shared_signatures = (
        postings.groupBy("signature")
        .agg(
            F.count("*").alias("k"),
            F.bit_or(class_bit).alias("any"),
            F.bit_xor(class_bit).alias("odd"),
        )
        .where("k > 1")
    )
    even_mask = F.col("any").bitwiseXOR(F.col("odd"))
    has_neighbour = (
        reduce(Column.bitwiseOR, neighbour_bits).bitwiseAND(F.col("any")) != 0
    )
    has_three_in_a_class = F.col("k") > F.bit_count("any") + F.bit_count(even_mask)
    return materialize(
        postings.join(prepare_for_skew_join(shared_signatures), "signature")
        .where(
            has_neighbour
            | (class_bit.bitwiseAND(even_mask) != 0)
            | has_three_in_a_class
        )
        .select("signature", "node", "missing")
    )


def _bucket_members(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and bucket. Signatures with identical posting lists share a bucket."""
    postings = _shared_postings(sets, min_percent)
    buckets = postings.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    return materialize(
        postings.join(prepare_for_skew_join(buckets), "signature")
        .repartition("node")
        .groupBy("node", "bucket")
        .agg(F.min("missing").alias("missing"))
        .join(sets.select("node", "n", "typicality", "bitmap"), "node")
        .withColumn("label", F.col("node"))
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span several groups. ``leads`` flags the largest group."""
    groups = members.groupBy("bucket", "label").agg(
        F.count("*").alias("k"), F.max("typicality").alias("typicality")
    )
    buckets = groups.groupBy("bucket").agg(
        F.max(F.struct("k", "typicality", "label")).label.alias("lead"),
        F.sum("k").alias("n_members"),
        F.count("*").alias("n_groups"),
    )
    unresolved_buckets = prepare_for_skew_join(buckets.where("n_groups > 1"))
    joined = members.drop("leads", "n_members").join(unresolved_buckets, "bucket")
    return materialize(
        joined.withColumn("leads", F.expr("label = lead")).drop("lead", "n_groups")
    )


def _prefix_columns(df: DataFrame, prefix: str, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"{prefix}_{name}" for name in df.columns)
    )


def _meets_jaccard_threshold(overlap: Column, min_percent: int) -> Column:
    return (100 + min_percent) * overlap >= min_percent * (F.col("a_n") + F.col("b_n"))


def _bitmap_overlap_bound() -> Column:
    """Return an upper bound on the overlap of two sets, based on their bitmaps."""
    a, b = F.col("a_bitmap"), F.col("b_bitmap")
    differences = (
        F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(signatures.BITMAP_WORDS)
    )
    return (F.col("a_n") + F.col("b_n") - reduce(add, differences)) / 2


def _find_candidate_pairs(
    members: DataFrame, min_percent: int, leads_only: bool
) -> DataFrame:
    """Return cross-group pairs that pass all filters. Side ``a`` is outside the leading group."""
    non_leaders = members.where("NOT leads")
    # Salt large buckets to spread them across tasks, replicating the smaller side to every slice.
    n_slices = F.ceil(F.col("n_members") / _MEMBERS_PER_SLICE)
    salt = F.pmod(F.xxhash64("node"), n_slices)
    all_salts = F.explode(F.sequence(F.lit(0), n_slices - 1))
    if leads_only:
        a = non_leaders.withColumn("slice", salt)
        b = members.where("leads").withColumn("slice", all_salts)
    else:
        a = non_leaders.withColumn("slice", all_salts)
        b = members.withColumn("slice", salt)
    join_keys = ["bucket", "slice"]
    max_overlap = F.expr("least(a_n - a_missing, b_n - b_missing)")
    return (
        _prefix_columns(a, "a", *join_keys)
        .join(_prefix_columns(b, "b", *join_keys), join_keys)
        .where("b_leads OR a_label > b_label")
        .where(
            _meets_jaccard_threshold(max_overlap, min_percent)
            & _meets_jaccard_threshold(_bitmap_overlap_bound(), min_percent)
        )
        .select("a_node", "a_label", "b_node", "b_label", "b_typicality")
        .distinct()
    )


def _get_set_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(node, text)`` for each set."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    return (
        texts.select(join_key, F.col("text").cast("binary"))
        .join(_as_lookup_table(materialize(sets.select("node", join_key)), 4), "key")
        .groupBy("node")
        .agg(F.first("text").alias("text"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, sets: DataFrame, size: int, min_percent: int
) -> DataFrame:
    """Return the labels ``(a, b)`` of pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(signatures.exact_shingles, size=size)
        )

        def is_similar(*text_pair: pa.Scalar) -> bool:
            a, b = (get_shingles(text.as_py()) for text in text_pair)
            return (100 + min_percent) * len(a & b) >= min_percent * (len(a) + len(b))

        for batch in batches:
            match_mask = pa.array(
                map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(match_mask)

    pair_nodes = pairs.select(F.explode(F.array("a_node", "b_node")).alias("node"))
    node_texts = _get_set_texts(sets.join(pair_nodes.distinct(), "node"), texts)
    b_texts = _prefix_columns(node_texts, "b").join(
        pairs.select("b_node").distinct(), "b_node"
    )
    return (
        pairs.join(_prefix_columns(node_texts, "a"), "a_node")
        .join(prepare_for_skew_join(b_texts), "b_node")
        .selectExpr("a_label AS a", "b_label AS b", "a_text", "b_text")
        .transform(map_batches, verify_batches, "a bigint, b bigint")
    )


def _filter_to_pair_buckets(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the members of buckets that contain side ``a`` of any pair."""
    a_members = members.join(
        _as_lookup_table(pairs.selectExpr("a_node AS node")), "node", "left_semi"
    )
    buckets = materialize(a_members.select("bucket").distinct())
    return members.join(_as_lookup_table(buckets), "bucket", "left_semi")


def _iter_label_merges(
    texts: DataFrame, sets: DataFrame, members: DataFrame, size: int, min_percent: int
) -> Iterator[DataFrame]:
    """Yield ``(node, label)`` mappings that, applied in order, give linked sets the same label."""
    pair_keys = ["a_node", "b_node"]
    checked_pairs = []
    for iteration in count():
        members = _unresolved_members(members)
        limit = _PARTNER_GROWTH**iteration
        candidates = _find_candidate_pairs(
            members, min_percent, leads_only=iteration == 0
        )
        if checked_pairs:
            candidates = candidates.join(
                _as_lookup_table(reduce(DataFrame.union, checked_pairs)),
                pair_keys,
                "left_anti",
            )
        # Keep one candidate beyond the limit to detect whether another pass is needed.
        order_by = [F.desc("b_typicality"), F.desc("b_node")]
        ranked = materialize(top_per_group(candidates, ["a_node"], order_by, limit + 1))
        max_rank = ranked.agg(F.max("position")).first()[0] or 0
        if max_rank:
            top_candidates = ranked.where(F.col("position") <= limit)
            checked_pairs.append(top_candidates.select(pair_keys))
            links = _verify_pairs(top_candidates, texts, sets, size, min_percent)
            label_mapping = _as_lookup_table(materialize(component_labels(links)))
            members = relabel(members, "label", label_mapping)
            yield label_mapping
        if iteration and max_rank <= limit:
            return
        if iteration:
            members = _filter_to_pair_buckets(
                members, ranked.where(F.col("position") > limit)
            )


def _label_components(
    docs: DataFrame, size: int, min_percent: int, sketch_bits: int
) -> DataFrame:
    """Label each row with its connected component.

    Returns ``(doc_id, text_hash, n, first, group_size)``, where ``first`` is the component's
    lowest key.
    """
    result_path = scratch_path(docs.sparkSession, "groups")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), normalized_text())
    with scratch_scope():
        profiles = _build_profiles(texts, size, min_percent, sketch_bits)
        duplicates = _as_lookup_table(_find_duplicate_sets(profiles.where("n > 0")))
        labelled = profiles.selectExpr("doc_id", "text_hash", "n", "node AS label")
        distinct_sets = profiles.where("n > 0").join(duplicates, "node", "left_anti")
        members = _bucket_members(distinct_sets, min_percent)
        for label_mapping in (
            duplicates,
            *_iter_label_merges(texts, distinct_sets, members, size, min_percent),
        ):
            labelled = relabel(labelled, "label", label_mapping)
        labelled = materialize(labelled, result_path)
    min_key = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias(
        "first"
    )
    groups = labelled.groupBy("label").agg(min_key, F.count("*").alias("group_size"))
    return labelled.join(prepare_for_skew_join(groups), "label")


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, group_size)`` for each row.

    Texts are split on ASCII whitespace, with A to Z lowercased. Two texts are linked if the Jaccard
    similarity of their shingles is at least ``min_percent``, and ``component_id`` is the smallest
    id in the connected component. A text shorter than a shingle counts as one shingle. A null or
    wordless text has no shingles and no links. Duplicate rows are linked like any identical texts.
    ``component_id`` is null only if every id in the group is null.

    The sketch has ``2 ** sketch_bits`` counters, broadcast at one byte each. A larger sketch
    distinguishes rarer shingles in a very large corpus; its size does not affect the result.
    """
    return _label_components(docs, shingle_words, min_percent, sketch_bits).selectExpr(
        "doc_id", "n AS n_shingles", "first.doc_id AS component_id", "group_size"
    )


def _find_all_links(
    docs: DataFrame, size: int, min_percent: int, sketch_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(a, b)`` per link between distinct sets, and ``(doc_id, n, node)`` per row."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), normalized_text())
    profiles = _build_profiles(texts, size, min_percent, sketch_bits)
    duplicates = _as_lookup_table(_find_duplicate_sets(profiles.where("n > 0")))
    sets = profiles.where("n > 0").join(duplicates, "node", "left_anti")
    members = _unresolved_members(_bucket_members(sets, min_percent)).withColumn(
        "leads", F.lit(False)
    )
    candidates = materialize(
        _find_candidate_pairs(members, min_percent, leads_only=False)
    )
    links = materialize(_verify_pairs(candidates, texts, sets, size, min_percent))
    return links, relabel(profiles.select("doc_id", "n", "node"), "node", duplicates)


def _count_links_within_groups(
    grouped: DataFrame,
    texts: DataFrame,
    members: DataFrame,
    size: int,
    min_percent: int,
) -> DataFrame:
    """Return partial counts ``(node, n_links)`` summing to the ``n_rows`` of a node's linked sets."""
    grouped = grouped.select(
        "label", "node", "n_rows", "typicality", "doc_id", "text_hash"
    )
    groups = grouped.groupBy("label").agg(
        F.count("*").alias("n_sets"),
        F.sum("n_rows").alias("group_size"),
        F.max(F.struct("typicality", "node")).node.alias("pivot_node"),
    )
    linked = materialize(
        grouped.join(prepare_for_skew_join(groups.where("n_sets > 1")), "label")
    )
    pair_counts = linked.where("n_sets = 2").selectExpr(
        "node", "group_size - n_rows AS n_links"
    )
    large_group_sets = linked.where("n_sets > 2")
    with_text = materialize(
        _get_set_texts(large_group_sets, texts).join(large_group_sets, "node")
    )
    pivots = with_text.where("node = pivot_node").selectExpr("label", "text AS pivot")
    with_pivot = with_text.join(prepare_for_skew_join(pivots), "label")
    cluster_members = materialize(find_cluster_members(with_pivot, size, min_percent))
    link_counts = pair_counts.union(count_cluster_links(cluster_members, min_percent))

    # Sets far from their pivot, as in a chain of transitive matches, fall back to the bucket join.
    outliers = materialize(
        large_group_sets.join(cluster_members, "node", "left_anti").selectExpr(
            "node AS a_node"
        )
    )
    if outliers.isEmpty():
        return link_counts
    lead_flags = cluster_members.selectExpr("node", "true AS leads").union(
        outliers.selectExpr("a_node", "false")
    )
    bucket_members = (
        _unresolved_members(_filter_to_pair_buckets(members, outliers))
        .drop("leads")
        .join(lead_flags, "node")
    )
    candidates = materialize(
        _find_candidate_pairs(bucket_members, min_percent, leads_only=False)
    )
    links = materialize(
        _verify_pairs(candidates, texts, large_group_sets, size, min_percent)
    )
    symmetric_links = links.toDF("node", "other").unionByName(
        links.toDF("other", "node")
    )
    row_counts = prepare_for_skew_join(
        large_group_sets.selectExpr("node AS other", "n_rows")
    )
    return link_counts.union(
        symmetric_links.join(row_counts, "other").select("node", "n_rows")
    )


def find_groups_with_link_counts(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> DataFrame:
    """Return ``find_similar_groups`` plus ``n_links``, the number of other rows each row links to.

    The counts are exact. Duplicates, and near-duplicates close to their group's most typical text,
    are counted without generating pairs.
    """
    result_path = scratch_path(docs.sparkSession, "groups")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), normalized_text())
    with scratch_scope():
        profiles = _build_profiles(texts, shingle_words, min_percent, sketch_bits)
        duplicates = _as_lookup_table(_find_duplicate_sets(profiles.where("n > 0")))
        sets = profiles.where("n > 0").join(duplicates, "node", "left_anti")
        members = _bucket_members(sets, min_percent)
        labelled = relabel(profiles.select("doc_id", "n", "node"), "node", duplicates)
        labelled = labelled.withColumn("label", F.col("node"))
        for label_mapping in _iter_label_merges(
            texts, sets, members, shingle_words, min_percent
        ):
            labelled = relabel(labelled, "label", label_mapping)
        labelled = materialize(labelled)
        row_counts = labelled.groupBy("node", "label").agg(F.count("*").alias("n_rows"))
        link_counts = (
            _count_links_within_groups(
                sets.join(row_counts, "node"),
                texts,
                members,
                shingle_words,
                min_percent,
            )
            .union(row_counts.selectExpr("node", "n_rows - 1"))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        labelled = materialize(
            labelled.join(prepare_for_skew_join(link_counts), "node"), result_path
        )
    groups = labelled.groupBy("label").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    return labelled.join(prepare_for_skew_join(groups), "label").selectExpr(
        "doc_id", "n AS n_shingles", "component_id", "group_size", "n_links"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and the document-to-set mapping.

    Each link appears once as ``(doc_id, other_id)``, with a set identified by its smallest id. The
    mapping has ``(doc_id, set_id)`` for each row with words. Links can grow quadratically with
    group size, so use ``find_similar_groups`` if only the groups are needed.
    """
    links, doc_nodes = _find_all_links(docs, shingle_words, min_percent, sketch_bits)
    doc_nodes = doc_nodes.where("n > 0").drop("n")
    set_ids = materialize(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("set_id"))
    )
    links_with_ids = links.join(set_ids.toDF("a", "a_id"), "a").join(
        set_ids.toDF("b", "b_id"), "b"
    )
    sorted_ids = F.array_sort(F.array("a_id", "b_id"))
    pairs = links_with_ids.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
    )
    return pairs, doc_nodes.join(set_ids, "node").drop("node")


def count_links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(doc_id, set_id, n_links)`` for each member returned by ``find_similar_pairs``.

    A row links to the other rows of its set, including duplicate rows, and to all rows of linked
    sets. Counts are derived from per-set row counts, so duplicates are never paired. Null and
    wordless texts are not members and are omitted.
    """
    row_counts = materialize(members.groupBy("set_id").agg(F.count("*").alias("n")))
    symmetric_links = pairs.toDF("set_id", "other").unionByName(
        pairs.toDF("other", "set_id")
    )
    linked = symmetric_links.join(
        row_counts.toDF("sized", "n"), F.expr("other <=> sized")
    )
    link_counts = (
        linked.select("set_id", "n")
        .union(row_counts.selectExpr("set_id", "n - 1"))
        .groupBy(F.col("set_id").alias("counted"))
        .agg(F.sum("n").alias("n_links"))
    )
    return members.join(
        prepare_for_skew_join(link_counts), F.expr("set_id <=> counted")
    ).drop("counted")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_bits: int = 22,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_similar_groups``.

    The row with the smallest id is kept. Ties are broken by a hash of the row.
    """
    grouped = _label_components(docs, shingle_words, min_percent, sketch_bits).where(
        "group_size > 1"
    )
    is_canonical = F.expr(
        "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    ).alias("stays")
    key_counts = grouped.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), is_canonical
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT stays OR count > 1"))
    keyed_docs = docs.select(row_struct(), document_key())
    unaffected = keyed_docs.join(
        _as_lookup_table(duplicate_keys.select("key"), 3), "key", "left_anti"
    )
    tied_docs = keyed_docs.join(
        _as_lookup_table(duplicate_keys.where("stays").select("key"), 3),
        "key",
        "left_semi",
    )
    deduplicated = top_per_group(
        tied_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))

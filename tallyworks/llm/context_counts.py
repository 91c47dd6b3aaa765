"""Count all contexts in a corpus and look up the predictors needed for each text.

Texts are stored in bundles of several megabytes. Each bundle's distinct cells and their counts are
sharded by slot range. Each shard sums the counts and returns predictors for only the cells that a
bundle requested. No process holds the full model, so its size is not limited by memory.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.kernels import context_mixing, pieces
from tallyworks.llm.kernels.texts import rebatch_by_size, slice_by_size, text_sizes
from tallyworks.storage.scratch import materialize

_BUNDLE_BYTES = 16 << 20
_DESCRIBE_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_SLOT = 4


def _release_freed_memory() -> None:
    """Return freed memory to the OS; Arrow and numpy each retain it and cannot share it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch_by_size(batches, _BUNDLE_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        size = int(text_sizes(batch["text"]).sum())
        yield pa.record_batch({"size": [size], "rows": [sink.getvalue().to_pybytes()]})


def _deserialize_bundle(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _build_shard_response(parts: pa.Table) -> pa.Table:
    cells = pieces.delta_decode(*pieces.unpack_slices(parts["gaps"]))
    counts, offsets = pieces.unpack_slices(parts["counts"])
    logits = context_mixing.cell_predictors(cells, counts)
    return parts.select(["bundle", "shard"]).append_column(
        "logits", pieces.to_binary_slices(logits, offsets)
    )


def _build_shard_requests(
    rows: pa.RecordBatch, codes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Return a bundle's delta-encoded cells and their counts, with one row per shard."""
    cells, counts = context_mixing.cell_counts(
        rows["text"], pc.invert(rows["held_out"]), codes
    )
    shards, starts = np.unique((cells >> 32) * n_shards >> 31, return_index=True)
    offsets = np.append(starts, len(cells))
    deltas, counts = (
        pieces.pack_slices(values, offsets)
        for values in (pieces.delta_encode(cells, offsets), counts)
    )
    return pa.record_batch({"shard": shards, "gaps": deltas, "counts": counts})


def map_code_lengths(
    texts: DataFrame,
    codes: np.ndarray,
    shard_bits: int,
    summarize: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``summarize(rows, nats)`` to each batch of rows and their code lengths in nats.

    All rows are scored, but ``held_out`` rows are excluded from training. The shard count is
    chosen so that, for prose, each shard holds at most about ``2 ** shard_bits`` slots.
    """
    bundles = map_batches(texts, _serialize_bundles, "size bigint, rows binary")
    bundles = materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))
    n_slots = (bundles.agg(F.sum("size")).first()[0] or 0) // _TEXT_BYTES_PER_SLOT
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max((n_slots >> shard_bits) + 1, n_partitions)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, rows in zip(
                batch["bundle"], map(_deserialize_bundle, batch["rows"])
            ):
                _release_freed_memory()
                request_batch = _build_shard_requests(rows, codes, n_shards)
                _release_freed_memory()
                yield request_batch.add_column(
                    0, "bundle", pa.repeat(bundle_id, len(request_batch))
                )

    def score_bundle(bundle: pa.Table, shard_responses: pa.Table) -> pa.Table:
        rows = _deserialize_bundle(bundle["rows"][0])
        logits, _ = pieces.from_binary_slices(
            shard_responses.sort_by("shard")["logits"], np.int32
        )
        _release_freed_memory()
        # Recompute the cells, since including them in the responses would triple their size.
        nats = context_mixing.local_code_lengths(rows["text"], codes, logits)
        _release_freed_memory()
        row_slices = slice_by_size(text_sizes(rows["text"]), _DESCRIBE_BATCH_BYTES)
        summaries = pa.concat_tables(
            summarize(rows[row_slice], nats[row_slice]) for row_slice in row_slices
        )
        _release_freed_memory()
        return summaries

    request_schema = f"bundle bigint, shard bigint, gaps {pieces.PACKED_SCHEMA}, counts {pieces.PACKED_SCHEMA}"
    requests = map_batches(bundles, generate_requests, request_schema)
    responses = requests.groupBy("shard").applyInArrow(
        _build_shard_response, "bundle bigint, shard bigint, logits binary"
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(responses.groupBy("bundle"))
        .applyInArrow(score_bundle, schema)
    )

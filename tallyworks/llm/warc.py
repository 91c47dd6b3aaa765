"""Read and write sharded WARC archives with byte-for-byte reproducible output.

Records are range-partitioned and sorted by page id. Shard boundaries come from exact sizes rather
than sampling, so they do not depend on the input partitioning. Each task compresses its shard one
record at a time, rolls over to a new file at the size limit, and renames each file into place once
it is complete. Task retries are therefore idempotent. The manifest is written last and is the only
source of truth for readers.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyworks.llm import warc_records
from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import with_computed_columns
from tallyworks.operators.joins import prepare_for_skew_join
from tallyworks.operators.ranking import with_running_totals
from tallyworks.storage.filesystem import HadoopPath
from tallyworks.storage.scratch import materialize, scratch_scope

_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint, sha256 string"
# An empty marker file, named with this prefix plus the manifest name, commits the archive.
_COMMIT_MARKER_PREFIX = "_COMMITTED-"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_HEADER_BYTES = 600
# Bounds the size of the shard boundary list. Beyond this count, shards get larger instead.
_MAX_SHARDS = 50_000
_BUFFER_BYTES = 4 << 20


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add ``key``, a string that sorts by page id (nulls last) and then by payload digest."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    df = with_computed_columns(df, digest=F.sha2("payload", 256))
    unsigned_hex_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(1 << 63))), 16, "0")
    return with_computed_columns(
        df, key=F.concat(F.coalesce(unsigned_hex_id, F.lit("~")), "digest")
    )


def _compute_shard_boundaries(page_sizes: DataFrame, shard_bytes: int) -> list[str]:
    key_sizes = materialize(
        page_sizes.groupBy("key").agg(
            F.sum(F.col("size") + _HEADER_BYTES).alias("size")
        )
    )
    total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
    target_bytes = max(shard_bytes, math.ceil(total_bytes / _MAX_SHARDS))
    offsets = with_running_totals(key_sizes, ["key"], end=F.col("size"))
    boundaries = offsets.groupBy(F.expr(f"(end - size) DIV {target_bytes}")).agg(
        F.min("key").alias("key")
    )
    return sorted(row.key for row in boundaries.collect())


def _shard_number(boundaries: list[str]) -> Column:
    """Binary-search for the index of the last shard boundary less than or equal to ``key``."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")
    strides = F.lit(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(shard: Column, stride: Column) -> Column:
        candidate = shard + stride
        return F.when(
            F.get(boundary_array, candidate) <= F.col("key"), candidate
        ).otherwise(shard)

    return F.aggregate(strides, F.lit(0), advance)


def _find_revisit_originals(page_sizes: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(key, original)`` for pages with a duplicated payload of at least ``min_bytes``."""
    candidates = page_sizes.where(F.col("size") >= min_bytes)
    originals = candidates.groupBy("digest").agg(
        F.min(F.struct("key", "url", "page_id")).alias("original"),
        F.count("*").alias("n"),
    )
    duplicates = candidates.join(
        prepare_for_skew_join(originals.where("n > 1")), "digest"
    )
    return duplicates.select("key", "original").distinct()


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


def _iter_gzip_members(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Yield one gzip member per page. A row with a null payload holds the original for its key."""
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, duplicate_index = None, 0
        for row in key_rows:
            if row["payload"] is None:
                original = row["original"]
                continue
            is_original = original is None or (
                original["key"] == key and duplicate_index == 0
            )
            yield _compress_record(
                warc_records.build_page_record(
                    row, duplicate_index, None if is_original else original, date
                )
            )
            duplicate_index += 1


@contextmanager
def _open_atomic_output(
    files: pyarrow.fs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file that is renamed to ``name`` on success or deleted on failure."""
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    try:
        with files.open_output_stream(temp_path, None, _BUFFER_BYTES) as output:
            yield output
        files.move(temp_path, f"{folder}/{name}")
    except BaseException:
        with suppress(OSError):
            files.delete_file(temp_path)
        raise


def _write_shard(
    members: Iterator[bytes], uri: str, shard: int, date: str, max_file_bytes: int
) -> Iterator[dict]:
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        header = _compress_record(warc_records.build_warcinfo_record(name, date))
        with _open_atomic_output(filesystem, folder, name) as output:
            n_bytes, n_records, digest = output.write(header), 0, hashlib.sha256(header)
            while member and (not n_records or n_bytes + len(member) <= max_file_bytes):
                n_bytes, n_records = n_bytes + output.write(member), n_records + 1
                digest.update(member)
                member = next(members, None)
        yield {
            "file": name,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime = _EPOCH,
    shard_bytes: int = 64 << 20,
    max_file_bytes: int = 16 << 20,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write a WARC record for each ``(page_id, url, html)`` row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the rest, including duplicate rows, as revisit records. Null
    ids sort last, and ties are broken by the smallest URL. A null ``html`` becomes an empty payload
    and a null URL becomes ``about:blank``. Characters not allowed in a header are percent-encoded.
    Only a single-record file can exceed ``max_file_bytes``. For multi-terabyte crawls, raise
    ``shard_bytes`` and ``max_file_bytes`` to about 1 GB.

    ``path`` must be on a file system that pyarrow can write to and must not contain a committed
    archive. Empty input produces an empty manifest and no WARC files.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    folder = HadoopPath(spark, path)
    if folder.names(f"{_COMMIT_MARKER_PREFIX}*"):
        raise FileExistsError(f"{path} already holds an archive")
    folder.create()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for entry in _write_shard(
                _iter_gzip_members(shard_rows, date), uri, shard, date, max_file_bytes
            ):
                yield pa.RecordBatch.from_pylist([entry])

    with scratch_scope():
        keyed_pages = _with_sort_key(pages)
        page_sizes = materialize(
            keyed_pages.withColumn("size", F.length("payload")).drop("payload")
        )
        boundaries = _compute_shard_boundaries(page_sizes, shard_bytes)
        # Union and sort the revisit references with the pages so payloads are shuffled only once.
        pages_and_refs = keyed_pages.drop("digest").unionByName(
            _find_revisit_originals(page_sizes, min_revisit_bytes), True
        )
        manifest_name = f"manifest-{uuid.uuid4().hex}"
        (
            with_computed_columns(pages_and_refs, shard=_shard_number(boundaries))
            .repartitionById(max(len(boundaries), 1), "shard")
            .sortWithinPartitions("key", F.isnotnull("payload"), "url")
            .transform(map_batches, write_partition, _MANIFEST_SCHEMA)
            .write.json(f"{path}/{manifest_name}")
        )
    folder.create_marker(_COMMIT_MARKER_PREFIX + manifest_name)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, n_records, n_bytes, sha256)`` for each file in a committed archive."""
    commit_markers = HadoopPath(spark, path).names(f"{_COMMIT_MARKER_PREFIX}*")
    if not commit_markers:
        raise FileNotFoundError(f"{path} holds no finished archive")
    return spark.read.json(
        f"{path}/{commit_markers[0].removeprefix(_COMMIT_MARKER_PREFIX)}",
        _MANIFEST_SCHEMA,
    )


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(f"{folder}/{entry['file']}") as source:
        digest = hashlib.sha256()
        while chunk := source.read(_BUFFER_BYTES):
            digest.update(chunk)
        if digest.hexdigest() != entry["sha256"]:
            raise ValueError(f"{entry['file']} differs from what the manifest lists")
        source.seek(0)
        for fields, block in warc_records.read_records(gzip.open(source)):
            if fields["WARC-Type"] != "warcinfo":
                yield warc_records.parse_page_metadata(fields, block) | {
                    "file": entry["file"]
                }


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's response and revisit records, verifying every file and block digest.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the original page id for a revisit), ``url``, ``payload`` (null for a revisit)
    and ``file``.
    """
    manifest = read_manifest(spark, path)
    uri = HadoopPath(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(uri, entry):
                rows.append(row)
                n_bytes += row["payload_bytes"] + _HEADER_BYTES
                if n_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    n_partitions = min(max(manifest.count(), 1), _MAX_SHARDS)
    partitioned_manifest = manifest.repartitionByRange(n_partitions, "file")
    return map_batches(
        partitioned_manifest, read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )

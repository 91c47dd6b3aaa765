"""Parquet tables with atomic updates.

Every update writes a new subdirectory (a segment) and then adds a commit marker. Readers see only
committed segments, so an interrupted write has no effect, and nothing is ever overwritten. A
segment's name encodes its version range; a later segment that covers that range supersedes it.

A table supports one writer at a time. A process deletes its own superseded segments after a grace
period of several updates, so a long-running stream leaves a bounded number behind.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.storage.filesystem import OwnedFolder, HadoopPath

_COMMITTED = "_COMMITTED"
# Up to this size, rewriting a segment is cheaper than keeping an extra one.
_SMALL_SEGMENT_BYTES = 8 << 20
# Retain superseded segments for this many updates so that in-flight reads can finish.
_GRACE_UPDATES = 10


class _Segment(NamedTuple):
    last: int
    first: int
    name: str


@dataclass
class _OwnedSegment:
    folder: OwnedFolder
    first: int
    superseded_by: float = math.inf


_owned_segments: dict[str, list[_OwnedSegment]] = defaultdict(list)


def _list_segments(spark: SparkSession, path: str, prefix: str) -> list[_Segment]:
    pattern = re.compile(rf"{prefix}-(\d+)-(\d+)-[0-9a-f]{{12}}")
    matches = map(pattern.fullmatch, HadoopPath(spark, path).names(f"{prefix}-*"))
    return [
        _Segment(int(match[2]), int(match[1]), match[0]) for match in matches if match
    ]


class StoredTable:
    """A versioned table that supports full overwrites and appends.

    Versions start at 0. A stream passes its ``batch_id`` as the version, and an update whose
    version is already committed is skipped. This makes batch replays idempotent.

    If ``schema`` is given, reading a table with no commits returns an empty DataFrame.
    """

    _SEGMENT_PREFIX = "updates"
    _SEGMENTS_BEFORE_FOLDING = 32

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema

    @classmethod
    def is_at(cls, spark: SparkSession, path: str) -> bool:
        """Return whether a table of this type exists at ``path``, even if it has no commits."""
        return bool(_list_segments(spark, path, cls._SEGMENT_PREFIX))

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return next((segment.last for segment in self._current_segments()), None)

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows that stays valid for the next ten updates."""
        return self._read(list(self._current_segments()))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return its contents."""
        if (version := self._next_number(batch_id)) is not None:
            self._commit(rows, 0, version)
        return self.read()

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting recent small segments as needed to limit the segment count."""
        if (version := self._next_number(batch_id)) is not None:
            to_compact = self._segments_to_fold()
            self._commit(
                self._fold(rows, to_compact),
                to_compact[-1].first if to_compact else version,
                version,
            )

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and orphaned segments a retention policy may delete."""
        active_segments = list(self._current_segments())
        version = active_segments[0].last if active_segments else -1
        obsolete = set(self._segments()) - set(active_segments)
        return [
            f"{self.path}/{name}"
            for last, _, name in sorted(obsolete)
            if last <= version
        ]

    def _segments(self) -> list[_Segment]:
        return _list_segments(self.spark, self.path, self._SEGMENT_PREFIX)

    def _current_segments(self) -> Iterator[_Segment]:
        """Yield the committed segments that have not been superseded, newest first."""
        table_dir = HadoopPath(self.spark, self.path)
        min_covered_version = math.inf
        for segment in sorted(self._segments(), reverse=True):
            if segment.last < min_covered_version and table_dir.holds(
                f"{segment.name}/{_COMMITTED}"
            ):
                min_covered_version = segment.first
                yield segment

    def _next_number(self, batch_id: int | None) -> int | None:
        version = self.version()
        next_version = 0 if version is None else version + 1
        if batch_id is None:
            return next_version
        return batch_id if batch_id >= next_version else None

    def _segments_to_fold(self) -> list[_Segment]:
        """Select the newest segments to compact, stopping at one over twice their combined size.

        A large segment is therefore rewritten only once newer data reaches half its size, and the
        segment count grows logarithmically with the table size.
        """
        segments = list(self._current_segments())
        sizes = []
        if len(segments) < self._SEGMENTS_BEFORE_FOLDING:
            return []
        for segment in segments:
            size = HadoopPath(self.spark, f"{self.path}/{segment.name}").size()
            if sizes and size > max(2 * sum(sizes), _SMALL_SEGMENT_BYTES):
                break
            sizes.append(size)
        should_compact = len(sizes) > 1 or sizes[0] <= _SMALL_SEGMENT_BYTES
        return segments[: len(sizes)] if should_compact else []

    def _fold(self, rows: DataFrame, segments: list[_Segment]) -> DataFrame:
        """Combine ``rows`` with the given segments to form the contents of a compacted segment."""
        return rows.unionByName(self._read(segments)) if segments else rows

    def _read(self, segments: list[_Segment]) -> DataFrame:
        if segments:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            return reader.parquet(
                *(f"{self.path}/{segment.name}" for segment in segments)
            )
        if self._schema is None:
            raise FileNotFoundError(
                f"nothing has been committed to the table at {self.path}"
            )
        return self.spark.createDataFrame([], self._schema).limit(0)

    def _commit(self, rows: DataFrame, first_version: int, last_version: int) -> None:
        path = f"{self.path}/{self._SEGMENT_PREFIX}-{first_version:08d}-{last_version:08d}-{uuid.uuid4().hex[:12]}"
        segment_dir = OwnedFolder(self.spark, path)
        rows.write.parquet(path)
        segment_dir.create_marker(_COMMITTED)
        self._schema = rows.schema
        self._retire_segments(_OwnedSegment(segment_dir, first_version), last_version)

    def _retire_segments(self, new_segment: _OwnedSegment, version: int) -> None:
        retained_segments = [new_segment]
        for segment in _owned_segments[self.path]:
            if segment.first >= new_segment.first:
                segment.superseded_by = min(segment.superseded_by, version)
            if version - segment.superseded_by < _GRACE_UPDATES:
                retained_segments.append(segment)
            else:
                segment.folder.remove()
        _owned_segments[self.path] = retained_segments


def build_zone_filter(rows: DataFrame, zone: Column) -> Column:
    """Build a filter for the ``zone`` values in ``rows``; they must be non-null, low-cardinality."""
    return zone.isin([value for (value,) in rows.select(zone).distinct().collect()])


class MergedTable(StoredTable):
    """A merge-on-read table with one row per key that avoids a full rewrite for every batch.

    ``combine`` reduces rows of the table's schema to one per key, for example by summing counts
    or keeping the latest record. Its result must not depend on how the rows were pre-aggregated.

    An append merges its rows with the most recent segments only, and a read merges the few
    remaining segments.

    If batches touch few values of an expression derived from the key, such as its month, pass that
    expression as ``zone`` to avoid shuffling the stored rows of other zones.
    """

    # Use a distinct prefix so these segments cannot be mistaken for a table that needs no merging.
    _SEGMENT_PREFIX = "merges"
    _SEGMENTS_BEFORE_FOLDING = 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        combine: Callable[[DataFrame], DataFrame],
        zone: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self._combine = combine
        self._zone = zone

    def read(self) -> DataFrame:
        segments = list(self._current_segments())
        latest_df = self._read(segments[:1])
        return self._fold(latest_df, segments[1:]) if len(segments) > 1 else latest_df

    def _fold(self, rows: DataFrame, segments: list[_Segment]) -> DataFrame:
        if self._zone is None or not segments:
            return self._combine(super()._fold(rows, segments))
        updates_df = super()._fold(rows, segments[:-1])
        base_df = self._read(segments[-1:])
        in_updated_zone = build_zone_filter(updates_df, self._zone)
        merged_df = self._combine(
            updates_df.unionByName(base_df.filter(in_updated_zone))
        )
        return merged_df.unionByName(base_df.filter(~in_updated_zone))

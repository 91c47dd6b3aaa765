"""A persistent positional index of a corpus, for exact phrase and proximity search.

As in a search engine, the corpus is indexed in segments of a few million words. Indexing requires
no shuffle, and posting lists are bounded by the segment size regardless of term frequency. Words
are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import text_hash, normalized_text
from tallyworks.llm.kernels.postings import (
    Postings,
    build_inverted_index,
    phrases_by_length,
)
from tallyworks.llm.kernels.texts import (
    ALPHANUMERIC_ALPHABET,
    rebatch_by_size,
    tokenize_texts,
)
from tallyworks.storage.scratch import materialize

# Each row holds either a term's posting list in a segment, or a document and its start position.
_INDEX_SCHEMA = (
    "segment bigint, term string, positions array<int>,"
    " doc_id bigint, text_hash bigint, first_word bigint, n_words bigint"
)
_MATCH_COLUMNS = "segment first_word doc_id text_hash n_words item_id start end".split()
_SEGMENTS_PER_TASK = 1 << 32


def _build_index_rows(chunk: pa.RecordBatch, segment_id: int) -> list[pa.RecordBatch]:
    tokens = tokenize_texts(chunk["text"], ALPHANUMERIC_ALPHABET)
    postings = pa.table(
        {"term": tokens.vocabulary, "positions": build_inverted_index(tokens)}
    )
    documents = pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "first_word": tokens.bounds[:-1],
            "n_words": np.diff(tokens.bounds),
        }
    )
    rows = pa.concat_tables([postings, documents], promote_options="default")
    return rows.add_column(
        0, "segment", pa.repeat(segment_id, rows.num_rows)
    ).to_batches()


def _resolve_document_matches(
    documents: pa.Table, item_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert matches to per-document word offsets, dropping any that cross a document boundary."""
    doc_starts = documents["first_word"].to_numpy()
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    matched_docs = documents.take(doc_indices)
    starts = starts - doc_starts[doc_indices]
    ends = ends - doc_starts[doc_indices]
    columns = [
        *matched_docs.select(_MATCH_COLUMNS[:-3]).columns,
        item_ids,
        starts,
        ends,
    ]
    return pa.table(columns, names=_MATCH_COLUMNS).filter(
        ends <= matched_docs["n_words"].to_numpy()
    )


class PositionalIndex:
    """A positional index stored as a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 16 << 20
    ) -> "PositionalIndex":
        """Index every word of every row into a new directory. Null texts are treated as empty."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() * _SEGMENTS_PER_TASK
            for segment_id, chunk in enumerate(
                rebatch_by_size(batches, segment_bytes), first_segment_id
            ):
                yield from _build_index_rows(chunk, segment_id)

        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_hash(), normalized_text()
        )
        # The Parquet v2 writer delta-encodes the sorted positions.
        map_batches(texts, index_partition, _INDEX_SCHEMA).write.option(
            "parquet.writer.version", "v2"
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(self.path)

    def postings(self) -> DataFrame:
        """Return the posting lists as ``(segment, term, positions)``."""
        return (
            self._rows()
            .filter("term IS NOT NULL")
            .select("segment", "term", "positions")
        )

    def documents(self) -> DataFrame:
        """Return ``(segment, doc_id, text_hash, first_word, n_words)`` for each indexed row."""
        return self._rows().filter("n_words IS NOT NULL").drop("term", "positions")

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return each match's ``documents`` row, ``item_id``, and ``start``/``end`` word offsets.

        Each ``(item_id, text)`` is searched as one phrase, or as sliding windows of ``window``
        words. A phrase matches where its words occur in order with at most ``slop`` intervening
        words in total. Only the shortest match is returned for each start position. Items with null
        text or no words match nothing, and duplicate items are dropped. Items are broadcast in
        blocks of about ``block_bytes``.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("window must be at least 1, and slop at least 0")
        items = materialize(
            items.select(F.col("item_id").cast("bigint"), normalized_text()).distinct()
        )
        n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
        n_blocks = math.ceil(n_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        blocks = (items.filter(block_id == i).toArrow() for i in range(n_blocks))
        return reduce(
            DataFrame.union,
            (self._search_block(block, window, slop) for block in blocks),
        )

    def _search_block(
        self, items: pa.Table, window: int | None, slop: int
    ) -> DataFrame:
        tokens = tokenize_texts(items["text"].combine_chunks(), ALPHANUMERIC_ALPHABET)
        n_terms = len(tokens.vocabulary)
        item_ids = items["item_id"].combine_chunks()
        queries = self._spark.sparkContext.broadcast(
            [
                (item_ids.take(text_indices), terms)
                for text_indices, terms in phrases_by_length(tokens, window)
            ]
        )

        def search_segment(posting_lists: pa.Table, documents: pa.Table) -> pa.Table:
            results = [
                pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64())).empty_table()
            ]
            if posting_lists.num_rows:
                documents = documents.sort_by("first_word")
                positions = posting_lists["positions"]
                postings = Postings(
                    posting_lists["code"].to_numpy(),
                    positions.combine_chunks(),
                    n_terms,
                )
                for ids, terms in queries.value:
                    for phrase_ids, starts, ends in postings.search(terms, slop):
                        results.append(
                            _resolve_document_matches(
                                documents, ids.take(phrase_ids), starts, ends
                            )
                        )
            return pa.concat_tables(results)

        terms = pa.table({"term": tokens.vocabulary, "code": np.arange(n_terms)})
        posting_lists = self.postings().join(
            F.broadcast(self._spark.createDataFrame(terms)), "term"
        )
        matches = materialize(
            posting_lists.drop("term")
            .groupBy("segment")
            .cogroup(self.documents().filter("n_words > 0").groupBy("segment"))
            .applyInArrow(
                search_segment, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
            )
        )
        queries.unpersist()
        return matches

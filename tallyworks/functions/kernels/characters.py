"""Code point frequency counts over batches of text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_SIZE = 1 << 20


def count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(group, ch, n)`` counts for batches of ``(group, text)``, with text as UTF-8 bytes.

    Texts are joined with line feeds so that invalid byte sequences cannot combine across rows.
    These separators are included in the counts.
    """
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("group", use_threads=False)
            .aggregate([("text", "list")])
        )
        joined = pc.binary_join(
            grouped["text_list"], pa.scalar(b"\n", batch["text"].type)
        )
        for group, encoded in zip(grouped["group"], joined):
            text = encoded.as_py().decode("utf-8", "replace")
            for start in range(0, len(text), _CHUNK_SIZE):
                codes = np.frombuffer(
                    text[start : start + _CHUNK_SIZE].encode("utf-32-le"), "<u4"
                )
                counts = np.bincount(codes)
                seen = np.flatnonzero(counts)
                columns = [
                    pa.repeat(group, len(seen)),
                    [chr(code) for code in seen],
                    counts[seen],
                ]
                yield pa.record_batch(columns, names=["group", "ch", "n"])

"""Helpers that find and replace text spans using built-in expressions.

Offsets are zero-based code point positions, and end offsets are exclusive. Runtime is roughly
linear in text length, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.columns import bind, regex_matches

_TEXT_CHUNK_LENGTH = 64


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride at each step."""

    def step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        last_level = F.length(F.bin(F.size(array))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_level), array, step)

    return bind(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``(start, end, value)`` for each match. The pattern must not match an empty string."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.zip_with(matches, prefix_scan(strides, operator.add), build_span)

    return bind(
        regex_matches(text, pattern),
        lambda matches: bind(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        ),
    )


def chunk_text(text: Column) -> Column:
    """Split text into fixed-size chunks so ``substring_from_chunks`` can seek without scanning."""
    return regex_matches(text, f"(?s).{{1,{_TEXT_CHUNK_LENGTH}}}")


def substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring between two offsets, clamped to the bounds of the text."""
    start = F.greatest(start, F.lit(0))
    length = F.greatest(end - start, F.lit(0))
    covering_chunks = F.slice(
        chunks,
        (start / _TEXT_CHUNK_LENGTH).cast("int") + 1,
        (length / _TEXT_CHUNK_LENGTH).cast("int") + 2,
    )
    return F.substring(
        F.concat_ws("", covering_chunks), start % _TEXT_CHUNK_LENGTH + 1, length
    )


def preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum.

    ``spans`` must be sorted by start offset.
    """
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, skipping spans contained in an earlier one."""

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = substring_from_chunks(chunks, max_ends[i], span.start)
            return F.when(span.end > max_ends[i], F.concat(prefix, span.replacement))

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    replaced_text = bind(
        chunk_text(text),
        lambda chunks: bind(
            preceding_max_ends(spans), lambda max_ends: rebuild_text(chunks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced_text).otherwise(text)

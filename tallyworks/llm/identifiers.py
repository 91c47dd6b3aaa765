"""Detect direct identifiers (PII): email addresses, IP addresses, card and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.columns import array_sum, bind, regex_matches
from tallyworks.llm.spans import find_match_spans


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII type: matches of ``pattern`` that pass ``is_valid``.

    ``hint`` is a cheap prefilter regex; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (i % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card_number(digits: Column) -> Column:
        checksum = array_sum(
            F.transform(regex_matches(F.reverse(digits), "."), luhn_term)
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds and \G anchor matches to the start of a character run or the end of the previous
# match, and possessive quantifiers prevent backtracking. Neither changes the results, but they
# avoid quadratic runtime and stack overflows on very long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\.[0-9]++\.", _is_ip
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x200-9-]{11}", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone),
)


def identifier_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return an array of ``(start, rank, end, kind, value, replacement)`` spans.

    Spans are sorted by start offset, then detector order. Detectors run independently, so spans of
    different kinds may overlap. Matches that fail validation are dropped, and their substrings
    are not retried.
    """

    def detect_spans(rank: int, detector: Detector) -> Column:
        def annotate_span(span: Column) -> Column:
            return F.struct(
                span.start.alias("start"),
                F.lit(rank).alias("rank"),
                span.end.alias("end"),
                F.lit(detector.kind).alias("kind"),
                span.value.alias("value"),
                F.lit(f"[{detector.kind.upper()}]").alias("replacement"),
            )

        valid_spans = F.filter(
            find_match_spans(text, detector.pattern),
            lambda span: detector.is_valid(span.value),
        )
        return F.when(
            text.rlike(detector.hint), F.transform(valid_spans, annotate_span)
        ).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                detect_spans(*ranked_detector)
                for ranked_detector in enumerate(detectors)
            )
        )
    )

"""Redaction of personal data and of terms that allow re-identification.

Masking an identifier is not enough if another word, such as a rare surname, identifies the same
person. Following Sánchez and Batet (2016), the disclosure risk of a term t for an entity e is
PMI(e; t) / IC(e), where IC(e) = -log p(e) and PMI(e; t) = log(p(e | t) / p(e)). Probabilities are
estimated from corpus-wide document frequencies. A high-risk term is generalised, or removed if its
generalised form is also high-risk. Only built-in expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.columns import (
    bind,
    document_key,
    regex_matches,
    row_struct,
    normalized_text,
    with_computed_columns,
)
from tallyworks.llm.counters import most_frequent
from tallyworks.llm.identifiers import DETECTORS, Detector, identifier_spans
from tallyworks.llm.spans import (
    substring_from_chunks,
    chunk_text,
    find_match_spans,
    preceding_max_ends,
    replace_spans,
)
from tallyworks.operators.joins import (
    broadcast_if_small,
    estimate_size_bytes,
    prepare_for_skew_join,
)
from tallyworks.storage.scratch import materialize

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Count and length limits for the frequent, safe terms that are filtered out before any shuffle.
_N_COMMON_TERMS = 100_000
_MAX_COMMON_TERM_LENGTH = 32


def leading_characters(term: Column) -> Column:
    """Mask a term as up to three leading characters and ``*``, as usual for names and postcodes."""
    return F.concat(F.left(term, F.least(F.length(term) - 1, F.lit(3))), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which identifiers to detect and how strictly to redact related terms."""

    detectors: Sequence[Detector] = DETECTORS
    # Redact terms that disclose at least this fraction of an entity's information content. At 1,
    # only terms that never occur without the entity are redacted.
    max_disclosure: float = 0.97
    # Mentions of an entity count as duplicates if this many characters on each side match.
    context_chars: int = 60
    broaden: Callable[[Column], Column] = leading_characters


def _extract_terms(text: Column) -> Column:
    return F.transform(F.array_distinct(regex_matches(text, _TERM_PATTERN)), F.lower)


def _expand_term_forms(terms: Column, policy: SanitisationPolicy) -> Column:
    """Return the distinct terms together with their generalised forms."""
    return bind(
        terms, lambda values: F.array_union(values, F.transform(values, policy.broaden))
    )


def _extract_mentions(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``(document, mentions, forms)`` for each row that contains an entity.

    ``mentions`` holds entity and passage hashes. ``forms`` holds all other terms and their
    generalised forms.
    """
    text = F.col("text")
    width = policy.context_chars + 1

    def build_mention(span: Column, chunks: Column) -> Column:
        before = F.lpad(
            substring_from_chunks(chunks, span.start - width, span.start), width, " "
        )
        after = F.rpad(
            substring_from_chunks(chunks, span.end, span.end + width), width, " "
        )
        # Drop terms that touch the outermost character, since they extend past the context window.
        context = F.regexp_replace(
            F.concat_ws(" ", before, after), rf"\A{_TERM_PATTERN}|{_TERM_PATTERN}\z", ""
        )
        entity = F.xxhash64(span.kind, F.lower(span.value))
        return F.struct(entity.alias("entity"), F.xxhash64(context).alias("passage"))

    df = docs.select(
        F.monotonically_increasing_id().alias("document"), normalized_text()
    )
    df = with_computed_columns(df, spans=identifier_spans(text, policy.detectors))
    mentions = bind(
        chunk_text(text),
        lambda chunks: F.transform("spans", lambda s: build_mention(s, chunks)),
    )
    other_terms = F.array_except(
        _extract_terms(text), F.transform(F.col("spans.value"), F.lower)
    )
    return df.filter(F.size("spans") > 0).select(
        "document",
        mentions.alias("mentions"),
        _expand_term_forms(other_terms, policy).alias("forms"),
    )


def _explode_entity_mentions(mentions: DataFrame) -> DataFrame:
    """Return one ``(document, entity, passage, n_entity)`` row per document and entity."""
    doc_entities = (
        mentions.select("document", F.inline("mentions"))
        .groupBy("document", "entity")
        .agg(F.min("passage").alias("passage"))
    )
    # Duplicate passages are not independent evidence, so count them once.
    entity_counts = doc_entities.groupBy("entity").agg(
        F.count_distinct("passage").alias("n_entity"), F.count("*").alias("n_holders")
    )
    # Entities unique to a document all have the same counts, so keep one representative.
    shared_entity = F.when(F.col("n_holders") > 1, F.col("entity"))
    return (
        doc_entities.join(prepare_for_skew_join(entity_counts), "entity")
        .groupBy("document", shared_entity.alias("shared"))
        .agg(*(F.min(name).alias(name) for name in ("entity", "passage", "n_entity")))
        .drop("shared")
    )


def _document_frequencies(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    forms = docs.select(
        F.explode(_expand_term_forms(_extract_terms(normalized_text()), policy)).alias(
            "term"
        )
    )
    return materialize(forms.groupBy("term").agg(F.count("*").alias("n_docs")))


def _compute_revealing_terms(
    docs: DataFrame, frequencies: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    mentions = materialize(_extract_mentions(docs, policy))
    cooccurrences = (
        _explode_entity_mentions(mentions)
        .join(mentions.select("document", "forms"), "document")
        .select("entity", "n_entity", "passage", F.explode("forms").alias("term"))
        .groupBy("entity", "n_entity", "term")
        .agg(
            F.count_distinct("passage").alias("n_together"),
            F.count("*").alias("n_docs_together"),
        )
    )
    n_without_entity = F.col("n_docs") - F.col("n_docs_together")
    # Add 1 so the information content stays positive for an entity that occurs in every document.
    information_content = F.log2((docs.count() + 1) / F.col("n_entity"))
    pmi = information_content + F.log2(
        F.col("n_together") / (F.col("n_together") + n_without_entity)
    )
    revealing_terms = materialize(
        cooccurrences.join(frequencies, "term")
        .select("term", (pmi / information_content).alias("disclosure"))
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    disclosure_lookup = revealing_terms.toDF("broader", "broader_disclosure")
    safe_form = F.when(F.col("broader_disclosure").isNull(), F.col("broader"))
    return materialize(
        revealing_terms.withColumn("broader", policy.broaden(F.col("term")))
        .join(disclosure_lookup, "broader", "left")
        .select(
            "term", "disclosure", F.coalesce(safe_form, F.lit("")).alias("replacement")
        )
    )


def find_revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``(term, disclosure, replacement)`` for terms at or above the disclosure threshold."""
    return _compute_revealing_terms(docs, _document_frequencies(docs, policy), policy)


def _find_terms_to_redact(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return ``(key, hits)`` per document: the index and replacement of each term to redact."""
    frequencies = _document_frequencies(docs, policy)
    revealing_terms = broadcast_if_small(
        _compute_revealing_terms(docs, frequencies, policy)
    )
    short_terms = frequencies.filter(F.length("term") <= _MAX_COMMON_TERM_LENGTH)
    common_safe_terms = most_frequent(short_terms, "n_docs", _N_COMMON_TERMS).join(
        revealing_terms, "term", "left_anti"
    )
    keyed_docs = with_computed_columns(
        docs.select("doc_id", "text"), key=document_key()
    )
    terms = keyed_docs.select(
        "key",
        F.posexplode(regex_matches(normalized_text(), _TERM_PATTERN)).alias(
            "number", "written"
        ),
    )
    hits = materialize(
        with_computed_columns(terms, term=F.lower("written"))
        .join(F.broadcast(common_safe_terms), "term", "left_anti")
        .join(revealing_terms, "term")
        .select("key", "number", "replacement")
    )
    hits_by_doc = hits.groupBy("key").agg(
        F.collect_set(F.struct("number", "replacement")).alias("hits")
    )
    return broadcast_if_small(hits_by_doc, 2 * estimate_size_bytes(hits))


def _add_term_spans(
    text: Column, identifiers: Column, hits: Column, rank: int
) -> Column:
    """Merge the identifier spans with the term spans that they do not already cover."""

    def build_term_span(term: Column, hit: Column) -> Column:
        return F.struct(
            term.start.alias("start"),
            F.lit(rank).alias("rank"),
            term.end.alias("end"),
            F.lit("term").alias("kind"),
            term.value.alias("value"),
            hit.replacement.alias("replacement"),
        )

    def drop_covered_terms(spans: Column) -> Column:
        return bind(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: (s.rank < rank) | (s.end > max_ends[i])
            ),
        )

    term_spans = bind(
        find_match_spans(text, _TERM_PATTERN),
        lambda matches: F.transform(
            hits, lambda hit: build_term_span(matches[hit.number], hit)
        ),
    )
    merged = bind(F.sort_array(F.concat(identifiers, term_spans)), drop_covered_terms)
    return F.when(hits.isNull(), identifiers).otherwise(merged)


def _with_sanitised_text(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    text = F.col("text")
    identifiers = F.col("identifiers")
    df = docs.select(row_struct(), document_key(), normalized_text())
    df = df.join(_find_terms_to_redact(docs, policy), "key", "left")
    df = with_computed_columns(df, identifiers=identifier_spans(text, policy.detectors))
    spans = _add_term_spans(text, identifiers, F.col("hits"), len(policy.detectors))
    df = with_computed_columns(df, spans=spans)
    return df.withColumn("clean_text", replace_spans(text, F.col("spans")))


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Detect personal data and return ``(doc_id, spans, clean_text)`` for each row.

    Spans are ``(kind, start, end, replacement)`` with code point offsets, sorted by start and then
    by detector order, with the kind ``term`` last. A revealing term is flagged wherever it occurs,
    even in documents that do not mention the entity. Null and empty texts have no spans and an
    empty ``clean_text``. Duplicate rows get the same result, and their entities are counted once.
    """

    def select_public_fields(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        )

    spans = F.transform("spans", select_public_fields).alias("spans")
    return _with_sanitised_text(docs, policy).select("row.doc_id", spans, "clean_text")


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact ``find_personal_data`` spans, keeping all rows and columns. Null text stays null."""
    text = F.when(F.col("row.text").isNotNull(), F.col("clean_text"))
    sanitised_row = F.col("row").withField("text", text).alias("row")
    return _with_sanitised_text(docs, policy).select(sanitised_row).select("row.*")

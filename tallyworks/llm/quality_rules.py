"""Quality filters that reject documents whose distributions diverge from their language's.

Each document is compared with a reference by Jensen-Shannon distance on two distributions:
character classes, and the language's most common words plus one bucket for all other words. Only
built-in expressions are used, and texts are scored without being shuffled.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.columns import (
    WORD_PATTERN,
    array_sum,
    bind,
    split_words,
    row_struct,
    normalized_text,
    with_computed_columns,
)
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ranking import top_per_group
from tallyworks.storage.scratch import materialize

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_ALPHABETIC_PATTERN = r"\A[\p{L}\p{M}]+\z"
# Lowercase, whitespace, uppercase, prose punctuation and digits. Anything else is a symbol.
_CHAR_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    r"[\s\p{Z}]+",
    r"[\p{Lu}\p{Lt}]+",
    r"""[.,;:?'"()\p{Pd}\p{Pi}\p{Pf}]+""",
    r"\p{N}+",
)
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Distances range from 0 to 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.14
    max_word_distance: float = 0.30
    # A second word distance limit, as a fraction of the distance of a text with no common words.
    max_share_of_lacking: float = 0.9
    # Shorter texts skip the corresponding check, as their distributions are unreliable.
    min_chars_compared: int = 50
    min_words_compared: int = 50
    # Each limit is relaxed by the distance this many outlier characters or words would add, so
    # that short texts are not rejected because of sampling noise.
    stray_chars: int = 14
    stray_words: int = 10
    # Up to this many digits are ignored, since any text may contain a few dates and numbers.
    free_digits: int = 100


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        distribution, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(array_sum(terms, "double")) / 2)


def _to_proportions(counts: Column, total: Column) -> Column:
    """Return the counts and the remainder as proportions of ``total``, or null if it is 0."""

    def normalize(values: Column, n: Column) -> Column:
        return F.when(
            n > 0,
            F.transform(F.array_append(values, n - array_sum(values)), lambda c: c / n),
        )

    return bind(
        counts.cast("array<bigint>"),
        lambda values: bind(total, lambda n: normalize(values, n)),
    )


def _unusual_characters(text: Column) -> Column:
    """Strip the most common ASCII characters so the slow Unicode regexes scan less text."""
    return F.regexp_replace(text, "[a-z .,]+", "")


def _char_distribution(text: Column, unusual: Column, free_digits: int = 0) -> Column:
    def count_char(character: str) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))

    def count_classes(separators: Column) -> Column:
        lower, spaces, upper, punctuation, digits = (
            F.length(unusual) - F.length(F.regexp_replace(unusual, c, ""))
            for c in _CHAR_CLASSES
        )
        ascii_lower = (
            F.octet_length(text)
            - F.octet_length(unusual)
            - separators[0]
            - separators[1]
        )
        return F.array(
            lower + ascii_lower,
            spaces + separators[0],
            upper,
            punctuation + separators[1],
            digits,
        )

    def normalize(counts: Column) -> Column:
        *non_digits, digits = (counts[i] for i in range(len(_CHAR_CLASSES)))
        n_ignored = F.least(digits, F.lit(free_digits))
        return _to_proportions(
            F.array(*non_digits, digits - n_ignored), F.length(text) - n_ignored
        )

    separator_counts = F.array(count_char(" "), count_char(".") + count_char(","))
    return bind(bind(separator_counts, count_classes), normalize)


def _word_distribution(words: Column, common_words: Column) -> Column:
    def join_short_words(max_bytes: Column) -> Column:
        short_words = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        return _pad_with_spaces(F.concat_ws("  ", short_words))

    def count_word(line: Column, word: Column) -> Column:
        removed_bytes = F.octet_length(line) - F.octet_length(
            F.replace(line, _pad_with_spaces(word))
        )
        return removed_bytes / (F.octet_length(word) + 2)

    # Searching a single string is several times faster than comparing array elements.
    line = bind(
        F.array_max(F.transform(common_words, F.octet_length)), join_short_words
    )
    counts = bind(
        line,
        lambda joined: F.transform(common_words, lambda word: count_word(joined, word)),
    )
    return _to_proportions(counts, F.size(words))


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _candidate_duplicate_windows(words: Column) -> Column:
    """Return the start indices of windows that share a hash. Only these need a text comparison."""

    def hash_windows(hashes: Column) -> Column:
        def hash_window(first: Column, start: Column) -> Column:
            return F.xxhash64(
                first, *(hashes[start + offset] for offset in range(1, _REPEAT_WINDOW))
            )

        return F.transform(F.slice(hashes, 1, n_windows), hash_window)

    def find_duplicate_starts(keys: Column) -> Column:
        def has_duplicate_hash(key: Column, i: Column) -> Column:
            adjacent_hashes = (
                F.shiftright(F.get(keys, i + offset), 32) for offset in (-1, 1)
            )
            return F.shiftright(key, 32).isin(*adjacent_hashes)

        return F.transform(
            F.filter(keys, has_duplicate_hash),
            lambda k: k.bitwiseAND(2**31 - 1).cast("int"),
        )

    def find_candidates(hashes: Column) -> Column:
        keys = F.transform(
            hashes, lambda hashed, start: F.shiftleft(hashed, 32) + start
        )
        all_distinct = F.size(F.array_distinct(hashes)) == n_windows
        return F.when(all_distinct, F.array()).otherwise(
            bind(F.sort_array(keys), find_duplicate_starts)
        )

    n_windows = F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    return bind(bind(F.transform(words, F.crc32), hash_windows), find_candidates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def build_entry(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                F.get(sorted_entries, i - 1).window, F.get(sorted_entries, i + 1).window
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(_REPEAT_WINDOW)))
        )

    entries = F.sort_array(
        F.transform(_candidate_duplicate_windows(words), build_entry)
    )
    return bind(bind(entries, find_duplicate_starts), count_covered_words)


def build_language_references(
    docs: DataFrame,
    n_common_words: int = 20,
    max_word_length: int = 6,
    min_docs: int = 10,
) -> DataFrame:
    """Compute ``(lang, char_shares, common_words, word_shares)`` from all documents.

    Character proportions are medians across documents, which makes them robust to outliers.
    Languages with fewer than ``min_docs`` non-empty texts are omitted. The row with a null ``lang``
    holds the corpus-wide character proportions. Common words are limited to ``max_word_length``
    letters to target function words, and frequency ties are broken alphabetically.
    """
    text, word = F.col("text"), F.col("word")
    texts = docs.filter(text != "").select("lang", normalized_text())
    # Round to limit the number of distinct values that the exact median keeps in memory.
    medians = (
        F.median(F.round(F.col("shares")[i], 3)) for i in range(len(_CHAR_CLASSES) + 1)
    )
    char_references = (
        with_computed_columns(
            texts,
            shares=bind(_unusual_characters(text), partial(_char_distribution, text)),
        )
        .rollup("lang")
        .agg(
            F.array(*medians).alias("mid"),
            F.count("*").alias("n"),
            F.grouping("lang").alias("all"),
        )
        .filter(
            (F.col("n") >= min_docs) & (F.col("lang").isNotNull() | (F.col("all") == 1))
        )
        .withColumn("total", array_sum(F.col("mid"), "double"))
        .filter(F.col("total") > 0)
        .select(
            "lang",
            F.transform("mid", lambda median: median / F.col("total")).alias(
                "char_shares"
            ),
        )
    )
    word_counts = (
        texts.filter(F.col("lang").isNotNull())
        .select("lang", F.explode(split_words(text)).alias("word"))
        .groupBy(
            "lang",
            F.when(F.length(word) <= max_word_length, word).otherwise("").alias("word"),
        )
        .agg(F.count("*").alias("n"))
    )
    is_alphabetic = word.rlike(_ALPHABETIC_PATTERN)
    word_references = (
        top_per_group(
            word_counts,
            ["lang"],
            [is_alphabetic.desc(), F.desc("n"), "word"],
            n_common_words,
        )
        .filter(is_alphabetic)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "word", "n"))).alias("top")
        )
        .join(word_counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang")
        .select(
            "lang",
            F.col("top.word").alias("common_words"),
            _to_proportions(F.col("top.n"), F.col("total")).alias("word_shares"),
        )
    )
    return materialize(char_references.join(word_references, "lang", "left"))


def _exceeds_distance_limit(
    distance_col: str, length: Column, limit: float, min_length: int, n_outliers: int
) -> Column:
    adjusted_limit = F.sqrt(limit**2 + F.try_divide(F.lit(n_outliers / 2), length))
    return F.coalesce(
        (length >= min_length) & (F.col(distance_col) > adjusted_limit), F.lit(False)
    )


def _lacks_common_words(n_words: Column, limits: QualityThresholds) -> Column:
    """Check whether the word distance is about as high as that of a text with no common words.

    The limit is relaxed for short texts, but stays below that baseline for every text long enough
    to be checked.
    """
    other_share = F.element_at("word_shares", -1)
    baseline = jensen_shannon_distance(
        F.lit([0.0, 1.0]), F.array(1 - other_share, other_share)
    )
    ratio = limits.max_share_of_lacking
    min_words = limits.min_words_compared
    adjusted_ratio = F.sqrt(
        ratio**2 + F.try_divide(F.lit((1 - ratio**2) * (min_words - 1)), n_words)
    )
    exceeds_limit = F.col("word_distance") > baseline * adjusted_ratio
    return F.coalesce((n_words >= min_words) & exceeds_limit, F.lit(False))


def _with_quality_verdicts(
    docs: DataFrame, references: DataFrame | None, limits: QualityThresholds
) -> DataFrame:
    references = build_language_references(docs) if references is None else references
    corpus_reference = references.filter(F.col("lang").isNull()).first()
    fallback = F.lit(corpus_reference.char_shares if corpus_reference else None).cast(
        "array<double>"
    )
    text, words = F.col("text"), F.col("words")
    df = docs.select(row_struct(), "lang", normalized_text())
    df = df.join(broadcast_if_small(references), "lang", "left")
    df = with_computed_columns(
        df, words=split_words(text), unusual=_unusual_characters(text)
    )
    df = with_computed_columns(
        df,
        n_words=F.size(words).cast("bigint"),
        word_chars=F.length(F.concat_ws("", words)).cast("bigint"),
        n_symbols=F.regexp_count("unusual", F.lit(_SYMBOL_PATTERN)).cast("bigint"),
        n_dup_lines=_count_duplicate_lines(text).cast("bigint"),
        n_repeat_words=_count_repeated_words(words),
        char_distance=jensen_shannon_distance(
            _char_distribution(text, F.col("unusual"), limits.free_digits),
            F.coalesce("char_shares", fallback),
        ),
        word_distance=jensen_shannon_distance(
            _word_distribution(words, F.col("common_words")), F.col("word_shares")
        ),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    is_char_outlier = _exceeds_distance_limit(
        "char_distance",
        F.length(text),
        limits.max_char_distance,
        limits.min_chars_compared,
        limits.stray_chars,
    )
    is_word_outlier = _exceeds_distance_limit(
        "word_distance",
        n_words,
        limits.max_word_distance,
        limits.min_words_compared,
        limits.stray_words,
    )
    passes_checks = ~(
        base_failed
        | is_char_outlier
        | is_word_outlier
        | _lacks_common_words(n_words, limits)
    )
    return df.withColumns({"base_failed": base_failed, "kept": passes_checks})


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, counts, quality flags and distances for each row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once).
    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    ``kept`` also requires ``char_distance`` and ``word_distance`` to be at or below their limits.

    ``references`` can come from ``build_language_references`` on a trusted corpus. By default they
    are built from ``docs`` without deduplication. A text whose language is null or has no reference
    is compared only with the corpus-wide character distribution. A distance that cannot be computed
    is null and never causes a rejection.
    """
    return _with_quality_verdicts(docs, references, limits).select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return (
        _with_quality_verdicts(docs, references, limits).filter("kept").select("row.*")
    )

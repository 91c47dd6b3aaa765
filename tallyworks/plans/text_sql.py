"""DuckDB reference SQL for the text queries."""

_WORDS_EXPR = "regexp_extract_all(lower(line), '[a-z]+')"

_NON_WHITESPACE_PATTERN = r"'[^\t-\r\x1C-\x20\x{85}\p{Z}]'"

_SPACE_TOKENS = """
CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
     ELSE string_split(rtrim(line, ' '), ' ') END
"""

_LETTER_TOKENS = """(
    SELECT book_id, regexp_replace(token, '[^a-zA-Z]', '', 'g') AS word
    FROM (SELECT book_id, unnest(string_split(line, ' ')) AS token FROM book_lines)
)"""

_WORD_OCCURRENCES = f"""(
    SELECT book_id, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT book_id, line_no, {_WORDS_EXPR} AS words FROM book_lines)
)"""

_BIGRAMS = f"""(
    SELECT book_id, word AS w1,
           lead(word) OVER (PARTITION BY book_id, line_no ORDER BY word_no) AS w2
    FROM {_WORD_OCCURRENCES} QUALIFY w2 IS NOT NULL
)"""

READ_LINES = "SELECT line FROM book_lines"

WORD_COUNT = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM book_lines)
GROUP BY word
"""

WORD_COUNT_JOB = STREAM_WORD_COUNT = WORD_COUNT

KEYWORD_COUNT_EXACT = f"""
SELECT word, count(*) AS n FROM {_LETTER_TOKENS}
WHERE word IN ('whale', 'ocean', 'Ahab') GROUP BY word
"""

KEYWORD_COUNT_JOB = KEYWORD_COUNT_EXACT

KEYWORD_COUNT_FOLDED = f"""
SELECT word, count(*) AS n FROM {_WORD_OCCURRENCES}
WHERE word IN ('creature', 'death', 'nature') GROUP BY word
"""

INITIAL_LETTER_COUNT = f"""
SELECT lower(word[1]) AS letter, count(*) AS n FROM {_LETTER_TOKENS} WHERE word <> '' GROUP BY 1
"""

INITIAL_LETTER_JOB = INITIAL_LETTER_COUNT

CHAR_COUNT = f"""
SELECT ch, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, {_NON_WHITESPACE_PATTERN})) AS ch FROM book_lines) GROUP BY ch
"""

CHAR_SHARES_BY_LANGUAGE = f"""
SELECT lang, ch, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM (SELECT lang, unnest(regexp_extract_all(text, {_NON_WHITESPACE_PATTERN})) AS ch FROM documents)
GROUP BY lang, ch
"""

TOP_BIGRAMS = f"""
SELECT w1, w2, count(*) AS n FROM {_BIGRAMS} GROUP BY w1, w2 ORDER BY n DESC, w1, w2 LIMIT 20
"""

TOP_BIGRAMS_PER_BOOK = f"""
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, w1, w2)::INT AS position,
       w1, w2, n
FROM (SELECT book_id, w1, w2, count(*) AS n FROM {_BIGRAMS} GROUP BY ALL) QUALIFY position <= 20
"""

BIGRAM_COLLOCATIONS = f"""
SELECT w1, w2, n, n_first, n_second, n::DOUBLE * n_all / (n_first::DOUBLE * n_second) AS lift
FROM (
    SELECT *, sum(n) OVER (PARTITION BY w1)::BIGINT AS n_first,
           sum(n) OVER (PARTITION BY w2)::BIGINT AS n_second, sum(n) OVER () AS n_all
    FROM (SELECT w1, w2, count(*) AS n FROM {_BIGRAMS} GROUP BY ALL))
WHERE n >= 5
"""

WORD_FREQUENCY_RANKS = f"""
SELECT word, n, row_number() OVER by_frequency AS position,
       sum(n) OVER by_frequency / sum(n) OVER () AS cumulative_share
FROM (SELECT word, count(*) AS n FROM {_WORD_OCCURRENCES} GROUP BY word)
WINDOW by_frequency AS (ORDER BY n DESC, word)
"""

BOOK_PROFILE = f"""
WITH sizes AS (
    SELECT book_id, count(*) AS n_lines,
           count(*) FILTER (NOT regexp_matches(line, {_NON_WHITESPACE_PATTERN})) AS n_blank,
           sum(len(regexp_extract_all(line, {_NON_WHITESPACE_PATTERN})))::BIGINT AS n_chars,
           sum(len({_SPACE_TOKENS}))::BIGINT AS n_tokens
    FROM book_lines GROUP BY book_id
),
letters AS (SELECT book_id, count(*) FILTER (word <> '') AS n FROM {_LETTER_TOKENS} GROUP BY 1),
words AS (
    SELECT book_id, count(*) AS n, count(DISTINCT word) AS different FROM {_WORD_OCCURRENCES} GROUP BY 1
)
SELECT sizes.*, letters.n AS n_letter_tokens, coalesce(words.n, 0) AS n_words,
       coalesce(different, 0) AS n_distinct_words
FROM sizes JOIN letters USING (book_id) LEFT JOIN words USING (book_id)
"""

DISTINCTIVE_WORDS = f"""
SELECT book_id, word, n, n_books, n * ln(all_books / n_books) AS score
FROM (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_books,
           (SELECT count(DISTINCT book_id) FROM book_lines) AS all_books
    FROM (SELECT book_id, word, count(*) AS n FROM {_WORD_OCCURRENCES} GROUP BY ALL))
WHERE n_books < all_books
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) <= 10
"""

KEYWORD_CONCORDANCE = f"""
SELECT book_id, line_no, word_no, word,
       coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
           AS words_before,
       coalesce(string_agg(word, ' ') OVER (book ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
           AS words_after
FROM {_WORD_OCCURRENCES}
WINDOW book AS (PARTITION BY book_id ORDER BY line_no, word_no)
QUALIFY word IN ('creature', 'death', 'nature')
"""

WORD_INVERTED_INDEX = f"""
SELECT word, book_id, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos
FROM {_WORD_OCCURRENCES} GROUP BY word, book_id
"""

WORD_INDEX_SEARCH = f"""
WITH asked AS (
    SELECT search_id, mode, {_WORDS_EXPR} AS wanted FROM (SELECT *, terms AS line FROM searches)
), lines AS (
    SELECT *, unnest(list_distinct(words)) AS word
    FROM (SELECT book_id, line_no, {_WORDS_EXPR} AS words FROM book_lines)
)
SELECT search_id, book_id, line_no FROM asked JOIN lines ON word = wanted[1]
WHERE CASE WHEN lower(trim(mode, ' ')) = 'phrase'
           THEN contains(' ' || array_to_string(words, ' ') || ' ',
                         ' ' || array_to_string(wanted, ' ') || ' ')
           ELSE list_has_all(words, wanted) END
"""

TEXT_STATISTICS_JOB = f"""
SELECT 'char' AS report, ch AS term, n FROM ({CHAR_COUNT})
UNION ALL SELECT 'keyword', word, n FROM ({KEYWORD_COUNT_FOLDED})
UNION ALL SELECT 'bigram', w1 || ' ' || w2, n FROM ({TOP_BIGRAMS})
"""

NEXT_WORD_JOB = f"""
WITH lines AS (
    SELECT {_WORDS_EXPR} AS w, row_number() OVER (PARTITION BY book_id ORDER BY line_no)
           <= 7 * count(*) OVER (PARTITION BY book_id) // 10 AS is_train
    FROM book_lines
), pairs AS (
    SELECT w[i] AS word, w[i + 1] AS next_word, count(*) FILTER (is_train) AS n_train,
           count(*) FILTER (NOT is_train) AS n_hits
    FROM (SELECT *, unnest(range(1, len(w))) AS i FROM lines) GROUP BY ALL
), suggested AS (
    SELECT word,
           (row_number() OVER (PARTITION BY word ORDER BY n_train DESC, next_word))::INT
               AS position,
           next_word, n_train, n_hits, (sum(n_hits) OVER (PARTITION BY word))::BIGINT AS n_test
    FROM pairs QUALIFY position <= 3 AND n_train > 0
)
SELECT *, sum(n_hits) OVER () / (SELECT nullif(sum(n_hits), 0) FROM pairs) AS hit_rate
FROM suggested
"""

RANK_BOOKS_BY_RELEVANCE = f"""
WITH books AS (
    SELECT book_id, length / avg(length) OVER () AS size, count(*) OVER () AS n_books
    FROM (SELECT book_id, sum(len({_WORDS_EXPR})) AS length FROM book_lines GROUP BY 1)
), counts AS (
    SELECT book_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_with
    FROM (SELECT book_id, unnest({_WORDS_EXPR}) AS word FROM book_lines) GROUP BY book_id, word
), asked AS (
    SELECT DISTINCT search_id, unnest({_WORDS_EXPR}) AS word
    FROM (SELECT search_id, terms AS line FROM searches)
), scores AS (
    SELECT search_id, book_id, count(*)::INT AS n_matched,
           sum(ln(1 + (n_books - n_with + 0.5) / (n_with + 0.5))
               * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * size))) AS score
    FROM asked JOIN counts USING (word) JOIN books USING (book_id) GROUP BY ALL
)
SELECT search_id, (row_number() OVER best_first)::INT AS position, book_id, n_matched, score
FROM scores WINDOW best_first AS (PARTITION BY search_id ORDER BY round(score, 12) DESC, book_id)
QUALIFY position <= 10
"""

"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL. Used only by tests."""

from string import ascii_lowercase, ascii_uppercase

_TEXT_EXPR = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_WORDS_EXPR = f"regexp_extract_all(translate({_TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN})"

WORD_AND_REPEAT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT_EXPR} AS text, regexp_extract_all({_TEXT_EXPR}, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split({_TEXT_EXPR}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[ \\t-\\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[at_word:at_word + 4], ' ') FOR at_word IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM (SELECT doc_id, {_LOWERCASE_WORDS_EXPR} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle) GROUP BY 1, 2
    HAVING 100 * count(*) >= 80 * (min(a.n_shingles) + min(b.n_shingles) - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON other = src
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

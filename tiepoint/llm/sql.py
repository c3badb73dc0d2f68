"""DuckDB reference SQL for the parts of the corpus queries expressible in SQL, used to test the Spark results."""

from tiepoint.llm.corpus import WORD_PATTERN

_WORDS_EXPR = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

TEXT_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) AS occurrences
    FROM (SELECT *, unnest(range(1, len(words) - 1)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM windows WHERE occurrences > 1) GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '{WORD_PATTERN}') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n_dup_lines, 0) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN lines USING (doc_id)"""

MATCHING_URL_RULES = """
WITH parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_EXPR}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM documents"""

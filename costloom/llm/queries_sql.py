"""DuckDB reference SQL that tests use to validate the corpus queries."""

from __future__ import annotations

from costloom.llm.quality_rules import STOP_WORDS

_STOP_WORDS_SQL = ", ".join(
    f"'{variant}'"
    for word in sorted(STOP_WORDS)
    for variant in (word, word.capitalize())
)

RULE_RESULTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), word_counts AS (
    SELECT doc_id, sum(length(word)) AS word_chars, count_if(word IN ({_STOP_WORDS_SQL})) AS n_stop_words
    FROM placed GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(word_chars, 0)::BIGINT AS word_chars, n_stop_words,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^ *([-*] |[•‣◦])')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN word_counts USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repetitive' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 10 * n_capitals > 3 * word_chars THEN 'shouting' END,
        CASE WHEN 25 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'duplicate_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_list' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'cut_off_lines' END) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

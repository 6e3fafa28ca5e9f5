"""Reference DuckDB SQL for some of the queries. It compares all pairs, so it is only suitable for small tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

_REACHABILITY_CTE = """
reached(id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON other = a
)"""

NEAR_DUPLICATE_TEXTS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), listed AS (
    SELECT doc_id, {_WORDS} AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[n], words[n + 1], words[n + 2]) FOR n IN range(1, greatest(len(words) - 1, 2))])
            AS shingle
    FROM listed WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), {_REACHABILITY_CTE}
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    least(doc_id, (SELECT min(other) FROM reached WHERE id = doc_id)) AS component_id
FROM documents
"""

QUALITY_VERDICTS_SQL = rf"""
WITH listed AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([concat_ws(' ', words[n], words[n + 1], words[n + 2]) FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM listed
), twins AS (
    SELECT doc_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM twins) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(regexp_extract_all(whole, '[\p{{L}}\p{{M}}]')) AS n_letters,
        n_words < 50 AS too_few_words,
        100 * n_repeat_words > 50 * n_words AS repeated_phrases,
        100 * n_symbols > 10 * n_words AS many_symbols,
        100 * len(regexp_extract_all(whole, '\p{{Lu}}')) > 50 * n_letters AS shouting,
        100 * n_letters < 60 * word_chars AS few_letters,
        100 * n_dup_lines > 30 * len(lines) AS repeated_lines,
        word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS odd_word_length
    FROM listed LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    too_few_words OR repeated_phrases AS base_failed,
    NOT (base_failed OR many_symbols OR shouting OR few_letters OR repeated_lines AND odd_word_length) AS kept,
    too_few_words::BIGINT + 2 * repeated_phrases::INT + 4 * many_symbols::INT + 8 * shouting::INT
        + 16 * few_letters::INT + 32 * repeated_lines::INT + 64 * odd_word_length::INT AS failures,
    2 AS policy_version
FROM judged
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS parts FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
), links AS (
    SELECT one.vec_id AS a, other.vec_id AS b
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.parts) = len(other.parts)
    WHERE a <> b AND list_cosine_similarity(one.parts, other.parts) >= 0.93
), {_REACHABILITY_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    least(vec_id, (SELECT min(other) FROM reached WHERE id = vec_id)) AS component_id,
    NOT EXISTS (FROM reached WHERE id = vec_id AND other < vec_id) AS kept
FROM embeddings
"""

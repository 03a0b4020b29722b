WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, ifnull(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normal
    FROM (SELECT row_no, source, dense_rank() OVER (ORDER BY doc_id, body) AS document,
                 unnest(string_split(body, chr(10))) AS line
          FROM texts)
    WHERE len(line_words) > 0
), hosts AS (
    SELECT source, greatest(3, least(100, count(DISTINCT (doc_id, body)) / 100)) AS line_limit
    FROM texts
    GROUP BY ALL
), line_counts AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (holders > line_limit) AS n_removed_lines,
           sum(len(line_words)) FILTER (holders > line_limit) AS n_removed_words
    FROM (SELECT *, count(DISTINCT document) OVER (PARTITION BY source, normal) AS holders
          FROM lines) AS held
    JOIN hosts ON held.source IS NOT DISTINCT FROM hosts.source
    GROUP BY ALL
), repeats AS (
    SELECT row_no, len(list_distinct(flatten(list([start, start + 1, start + 2])))) AS n_covered
    FROM (SELECT *
          FROM (SELECT row_no, unnest(range(1, len(words) - 1)) AS start,
                       unnest(words[:-3]) AS a, unnest(words[2:-2]) AS b, unnest(words[3:]) AS c
                FROM texts
                WHERE len(words) > 2)
          QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       ifnull(line_counts.n_dup_lines, 0) AS n_dup_lines,
       ifnull(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * ifnull(line_counts.n_removed_words, 0) <= n_words AS kept,
       ifnull(line_counts.n_removed_lines, 0) AS n_removed_lines,
       ifnull(line_counts.n_removed_words, 0)::BIGINT AS n_removed_words
FROM texts
LEFT JOIN line_counts USING (row_no)
LEFT JOIN repeats USING (row_no)

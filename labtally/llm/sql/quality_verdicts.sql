-- For sources that are bare names in lower case.
-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three_words
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source AS host, len(words) AS n_words,
           CAST(ifnull(list_sum([length(word) FOR word IN words]), 0) AS BIGINT) AS word_chars,
           len(regexp_extract_all(ifnull(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN split(ifnull(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, ifnull(n_repeat_words, 0) AS n_repeat_words
    FROM document_words LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, [broken FOR broken IN [
        if(n_words < 50, 'too_short', NULL),
        if(100 * n_repeat_words > 50 * n_words, 'repetitive', NULL),
        if(n_symbols > 1e-1 * n_words, 'symbols', NULL),
        if(n_dup_lines > 3e-1 * len(lines), 'duplicate_lines', NULL),
        if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL)
    ] IF broken IS NOT NULL] AS failed_rules
    FROM measured
), hosts AS (
    SELECT host, count(*) AS n, count_if(len(failed_rules) > 0) AS failed, sum(failed) OVER () / sum(n) OVER () AS mean
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT (sum(n * (failed / n - mean) ** 2 / nullif(mean * (1 - mean), 0)) - count(*) + 1)
               / nullif(sum(n) - sum(n * n) / sum(n) - count(*) + 1, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS strength
    FROM hosts
), rates AS (
    SELECT host, (failed + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       list_has_any(failed_rules, ['too_short', 'repetitive']) AS base_failed,
       NOT base_failed AND ifnull(host_failure_rate, 0) <= 0.5 AS kept,
       failed_rules, host, host_failure_rate, ifnull(host_failure_rate, 0) <= 0.5 AS host_ok
FROM judged LEFT JOIN rates USING (host)

WITH RECURSIVE links AS (
    SELECT trim(case_number, ' ') AS case_number, min(trim(remake_of, ' ')) AS parent_case
    FROM cases
    WHERE trim(case_number, ' ') <> '' AND trim(remake_of, ' ') <> ''
    GROUP BY ALL
), descendants AS (
    SELECT case_number, parent_case AS original_case, 1 AS depth
    FROM links
    WHERE parent_case NOT IN (SELECT case_number FROM links)
    UNION ALL
    SELECT links.case_number, original_case, depth + 1
    FROM descendants JOIN links ON links.parent_case = descendants.case_number
)
SELECT *, original_case IS NULL AS looped FROM links LEFT JOIN descendants USING (case_number)

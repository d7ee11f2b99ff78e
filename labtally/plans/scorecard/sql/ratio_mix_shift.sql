-- uses: ops_fractions
WITH months AS (
    SELECT month_start, metric, tab_key, sum(top) AS amount, sum(bottom) AS cases
    FROM ops_fractions
    SEMI JOIN (SELECT * FROM ops_rows WHERE remake_shipped IS NOT NULL) USING (tab_key, month_start)
    WHERE metric IN ('otd', 'quality', 'tat')
    GROUP BY ALL
), pairs AS (
    SELECT *
    FROM months
    FULL JOIN (
        SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, metric, tab_key,
               amount AS old_amount, cases AS old_cases
        FROM months
    ) USING (month_start, metric, tab_key)
)
SELECT month_start, metric, tab.tab_key,
       if(tab.cases > 0 AND tab.old_cases > 0,
          (tab.amount / tab.cases - tab.old_amount / tab.old_cases) * tab.cases / lab.cases, 0) AS rate_effect,
       ifnull(tab.amount, 0) / lab.cases - ifnull(tab.old_amount, 0) / lab.old_cases - rate_effect
           - (ifnull(tab.cases, 0) / lab.cases - ifnull(tab.old_cases, 0) / lab.old_cases)
           * lab.old_amount / lab.old_cases AS mix_effect
FROM pairs AS tab JOIN pairs AS lab USING (month_start, metric)
WHERE tab.tab_key <> 'all' AND lab.tab_key = 'all' AND lab.cases > 0 AND lab.old_cases > 0

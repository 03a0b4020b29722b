-- uses: exact_wide
WITH parts AS (
    SELECT month_start, product_line, sum(ifnull(spend_usd, 0)) AS spend, sum(conversions) AS won,
           sum(spend_usd) / nullif(won, 0) AS cpa,
           sum(won) OVER (PARTITION BY month_start) AS all_won
    FROM exact_wide
    WHERE month_start IS NOT NULL
    GROUP BY month_start, product_line
    QUALIFY all_won != 0
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM parts
), changes AS (
    SELECT coalesce(n.month_start, o.month_start) AS month_start,
           coalesce(n.product_line, o.product_line) AS product_line,
           ifnull(n.spend / n.all_won, 0) - ifnull(o.spend / o.all_won, 0) AS cpa_change_usd,
           ifnull((n.cpa - o.cpa) * (n.won / n.all_won + o.won / o.all_won) / 2, 0)
               AS rate_effect_usd
    FROM parts AS n
    FULL JOIN earlier AS o
           ON n.month_start = o.month_start AND n.product_line IS NOT DISTINCT FROM o.product_line
)
SELECT *, cpa_change_usd - rate_effect_usd AS mix_effect_usd
FROM changes
WHERE month_start IN (SELECT month_start FROM parts INTERSECT SELECT month_start FROM earlier)

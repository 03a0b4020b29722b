-- uses: exact_fact
SELECT campaign_id, spend::DOUBLE AS spend_usd, row_number() OVER largest_first AS spend_rank,
       sum(spend) OVER largest_first::DOUBLE / sum(spend) OVER () AS cumulative_share,
       CASE WHEN sum(spend) OVER largest_first - spend < 0.80 * sum(spend) OVER () THEN 'A'
            WHEN sum(spend) OVER largest_first - spend < 0.95 * sum(spend) OVER () THEN 'B'
            ELSE 'C' END AS tier
FROM (SELECT campaign_id, sum(spend_usd) AS spend FROM exact_fact GROUP BY ALL)
WHERE campaign_id IS NOT NULL AND spend > 0
WINDOW largest_first AS (ORDER BY spend DESC, campaign_id)

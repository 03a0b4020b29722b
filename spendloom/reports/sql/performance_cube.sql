-- uses: exact_wide
SELECT grouping(brand, product_line, platform, month_start)::INTEGER AS rolled_up,
       brand, product_line, platform, month_start, count(DISTINCT campaign_id) AS campaigns,
       sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
       sum(COLUMNS(['spend_usd', 'conversions']))::DOUBLE,
       sum(spend_usd)::DOUBLE / nullif(sum(conversions), 0) AS cpa_usd
FROM exact_wide
GROUP BY CUBE (brand, product_line, platform, month_start)
HAVING count(*) > 0

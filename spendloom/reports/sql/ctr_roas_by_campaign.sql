-- uses: exact_fact
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend_usd / nullif(clicks, 0) AS cpc_usd,
       spend_usd / nullif(conversions, 0) AS cpa_usd,
       conversion_value_usd / nullif(spend_usd, 0) AS roas
FROM (SELECT campaign_id, platform, sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
             sum(COLUMNS(['spend_usd', 'conversions', 'conversion_value_usd']))::DOUBLE
      FROM exact_fact GROUP BY ALL)

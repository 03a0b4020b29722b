-- uses: staged_ads
SELECT date_day, campaign_id, count(*) AS ad_rows, sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
       sum(COLUMNS(['spend_usd', 'conversions']))::DOUBLE
FROM staged_ads
WHERE platform = 'meta'
GROUP BY ALL

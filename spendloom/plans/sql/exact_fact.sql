-- The ad fact with exact decimals and calendar buckets.
-- uses: staged_ads
SELECT date_day, date_trunc('month', date_day)::DATE AS month_start,
       date_trunc('week', date_day)::DATE AS week_start, platform, campaign_id,
       sum(COLUMNS(['impressions', 'clicks']))::BIGINT,
       sum(COLUMNS(['spend_usd', 'conversions', 'conversion_value_usd']))
FROM staged_ads
GROUP BY ALL

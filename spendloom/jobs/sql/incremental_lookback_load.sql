-- uses: exact_fact delivered_fact
SELECT DISTINCT ON (date_day, platform, campaign_id)
       md5(format('{}|{}|{}', date_day, platform, campaign_id)) AS ad_performance_sk,
       date_day, platform, campaign_id, impressions, clicks,
       COLUMNS(['spend_usd', 'conversions', 'conversion_value_usd'])::DOUBLE, landed_on
FROM (FROM exact_fact
      UNION ALL BY NAME
      FROM delivered_fact WHERE campaign_id IS NOT NULL AND landed_on - date_day BETWEEN 0 AND 7)
ORDER BY landed_on DESC NULLS LAST

-- uses: exact_fact
SELECT md5(format('{}|{}|{}', date_day, platform, campaign_id)) AS ad_performance_sk,
       date_day, platform, campaign_id, impressions, clicks,
       COLUMNS(['spend_usd', 'conversions', 'conversion_value_usd'])::DOUBLE
FROM exact_fact

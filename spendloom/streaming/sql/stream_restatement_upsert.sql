SELECT report_date AS date_day, campaign_id, landed_on, count(*) OVER campaign_day AS deliveries,
       count(*) AS ad_rows, sum(ifnull(impressions, 0))::BIGINT AS impressions,
       sum(ifnull(clicks, 0))::BIGINT AS clicks,
       sum(ifnull(conversions, 0)::DECIMAL(24, 6))::DOUBLE AS conversions
FROM meta_ads_deliveries
WHERE report_date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY report_date, campaign_id, landed_on
WINDOW campaign_day AS (PARTITION BY report_date, campaign_id)
QUALIFY landed_on = max(landed_on) OVER campaign_day

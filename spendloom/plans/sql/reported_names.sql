SELECT 'meta' AS platform, campaign_id, report_date, campaign_name FROM meta_ads_daily
UNION ALL
SELECT 'google', campaign_id, report_date, campaign_name FROM google_ads_daily

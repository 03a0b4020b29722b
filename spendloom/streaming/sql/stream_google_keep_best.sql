-- uses: stg_google_ads
SELECT date_day, campaign_id, impressions, clicks, spend_usd, conversions,
       (SELECT count(*) FROM google_ads_daily
        WHERE report_date IS NOT DISTINCT FROM date_day
          AND campaign_id IS NOT DISTINCT FROM stg_google_ads.campaign_id) AS copies
FROM stg_google_ads

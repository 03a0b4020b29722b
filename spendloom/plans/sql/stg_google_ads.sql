SELECT DISTINCT ON (report_date, campaign_id)
       report_date AS date_day, 'google' AS platform, campaign_id,
       campaign_name AS campaign_name_raw, advertising_channel_type AS channel_type,
       impressions, clicks, round(cost_micros * 0.000001, 2)::DOUBLE AS spend_usd, conversions,
       round(conversions_value_micros * 0.000001, 2)::DOUBLE AS conversion_value_usd
FROM google_ads_daily
ORDER BY impressions DESC NULLS LAST, cost_micros DESC NULLS LAST, clicks DESC NULLS LAST,
         conversions DESC NULLS LAST, campaign_name NULLS LAST,
         advertising_channel_type NULLS LAST, conversions_value_micros DESC NULLS LAST

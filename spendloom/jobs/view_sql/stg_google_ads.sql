SELECT report_date AS date_day, 'google' AS platform, campaign_id,
       campaign_name AS campaign_name_raw, advertising_channel_type AS channel_type,
       impressions, clicks, double(round(cost_micros * 0.000001, 2)) AS spend_usd, conversions,
       double(round(conversions_value_micros * 0.000001, 2)) AS conversion_value_usd
FROM (SELECT *, row_number() OVER (
                 PARTITION BY report_date, campaign_id
                 ORDER BY impressions DESC, cost_micros DESC, clicks DESC, conversions DESC,
                          campaign_name NULLS LAST, advertising_channel_type NULLS LAST,
                          conversions_value_micros DESC) AS place
      FROM {raw}.google_ads_daily)
WHERE place = 1

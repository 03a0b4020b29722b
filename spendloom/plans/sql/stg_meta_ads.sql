-- uses: priced_meta_rows
SELECT report_date AS date_day, 'meta' AS platform, campaign_id, campaign_name AS campaign_name_raw,
       adset_id, ad_id, upper(objective) AS objective, placement, impressions, clicks,
       reported_currency, spend_usd AS spend_local, dollars::DOUBLE AS spend_usd,
       ifnull(conversions, 0) AS conversions,
       ifnull(conversion_value_usd, 0) AS conversion_value_usd
FROM priced_meta_rows

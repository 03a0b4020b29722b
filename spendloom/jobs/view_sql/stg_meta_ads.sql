SELECT report_date AS date_day, 'meta' AS platform, campaign_id, campaign_name AS campaign_name_raw,
       adset_id, ad_id, upper(objective) AS objective, placement, impressions, clicks,
       reported_currency, ads.spend_usd AS spend_local,
       double(round(ads.spend_usd::DECIMAL(24, 6) * nvl(usd_per_unit, 1)::DECIMAL(13, 6), 2))
           AS spend_usd,
       zeroifnull(conversions) AS conversions,
       zeroifnull(conversion_value_usd) AS conversion_value_usd
FROM (SELECT *, nvl(upper(currency), 'USD') AS reported_currency FROM {raw}.meta_ads_daily) AS ads
LEFT JOIN {raw}.fx_rates AS rates ON rates.currency = reported_currency

-- The fact rows of each delivery on its own, with exact decimals.
SELECT landed_on, report_date AS date_day, 'meta' AS platform, campaign_id,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(round(spend_usd::DECIMAL(24, 6) * ifnull(usd_per_unit, 1)::DECIMAL(13, 6), 2))
           AS spend_usd,
       sum(ifnull(conversions, 0)::DECIMAL(24, 6)) AS conversions,
       sum(ifnull(conversion_value_usd, 0)::DECIMAL(24, 6)) AS conversion_value_usd
FROM meta_ads_deliveries AS ad
LEFT JOIN fx_rates ON fx_rates.currency = upper(ifnull(ad.currency, 'USD'))
GROUP BY ALL
UNION ALL
(SELECT DISTINCT ON (landed_on, report_date, campaign_id)
        landed_on, report_date, 'google', campaign_id, impressions, clicks,
        round(cost_micros * 0.000001, 2), conversions::DECIMAL(24, 6),
        round(conversions_value_micros * 0.000001, 2)
 FROM google_ads_deliveries
 ORDER BY impressions DESC NULLS LAST, cost_micros DESC NULLS LAST, clicks DESC NULLS LAST,
          conversions DESC NULLS LAST, campaign_name NULLS LAST,
          advertising_channel_type NULLS LAST, conversions_value_micros DESC NULLS LAST)

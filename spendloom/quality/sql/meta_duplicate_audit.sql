SELECT report_date, campaign_id, adset_id, ad_id, upper(objective) AS objective, placement,
       count(*) AS copies,
       count(DISTINCT (impressions, clicks, spend_usd, conversions, conversion_value_usd))
           AS versions,
       (sum(ifnull(impressions, 0)) - max(ifnull(impressions, 0)))::BIGINT AS excess_impressions
FROM meta_ads_daily
GROUP BY ALL
HAVING copies > 1

-- uses: exact_campaign_days
SELECT today.campaign_id, today.date_day,
       sum(past.spend) FILTER (today.date_day - past.date_day < 7)::DOUBLE AS spend_7d,
       sum(past.conversions) FILTER (today.date_day - past.date_day < 7)::DOUBLE AS conversions_7d,
       spend_7d / nullif(conversions_7d, 0) AS cpa_7d,
       sum(past.spend)::DOUBLE AS spend_28d, sum(past.conversions)::DOUBLE AS conversions_28d,
       spend_28d / nullif(conversions_28d, 0) AS cpa_28d
FROM exact_campaign_days AS today
JOIN exact_campaign_days AS past
  ON today.campaign_id = past.campaign_id AND today.date_day - past.date_day BETWEEN 0 AND 27
GROUP BY today.campaign_id, today.date_day

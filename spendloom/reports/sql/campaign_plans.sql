SELECT campaign_id, max(budget_usd)::DECIMAL(24, 6) AS budget,
       min(campaign_start_date) AS flight_start, max(campaign_end_date) AS flight_end
FROM campaign_metadata
WHERE campaign_id IS NOT NULL
GROUP BY ALL

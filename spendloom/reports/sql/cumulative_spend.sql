-- uses: exact_campaign_days
SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY date_day)::DECIMAL(26, 6) AS so_far
FROM exact_campaign_days

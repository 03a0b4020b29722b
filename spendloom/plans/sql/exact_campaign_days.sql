-- Totals over both platforms per known campaign and day, nulls counting as 0.
-- uses: exact_fact
SELECT campaign_id, date_day, week_start, month_start,
       sum(ifnull(spend_usd, 0)) AS spend, sum(ifnull(conversions, 0)) AS conversions
FROM exact_fact
WHERE campaign_id IS NOT NULL AND date_day IS NOT NULL
GROUP BY ALL

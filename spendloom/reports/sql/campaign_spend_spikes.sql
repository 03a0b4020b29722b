-- uses: exact_fact
SELECT day.date_day, platform, campaign_id, day.spend_usd::DOUBLE AS spend_usd,
       avg(earlier.spend_usd) AS usual_spend_usd,
       day.spend_usd / avg(earlier.spend_usd) AS times_usual
FROM exact_fact AS day
JOIN exact_fact AS earlier USING (platform, campaign_id)
WHERE day.date_day - earlier.date_day BETWEEN 1 AND 14 AND earlier.spend_usd > 0
GROUP BY day.date_day, platform, campaign_id, day.spend_usd
HAVING count(*) >= 7 AND day.spend_usd * count(*) > 3 * sum(earlier.spend_usd)

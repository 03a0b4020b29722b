-- uses: exact_campaign_days
WITH full_weeks AS (
    SELECT campaign_id, week_start, (sum(spend) * 100)::HUGEINT AS cents
    FROM exact_campaign_days GROUP BY ALL HAVING count(*) = 7
)
SELECT later.campaign_id, later.week_start, earlier.cents / 100 AS prev_week_spend_usd,
       later.cents / 100 AS this_week_spend_usd,
       round(10000 * (later.cents - earlier.cents) // earlier.cents / 10) / 10 AS wow_growth_pct,
       row_number() OVER (ORDER BY wow_growth_pct DESC, later.campaign_id, later.week_start)
           AS growth_rank
FROM full_weeks AS later
JOIN full_weeks AS earlier
  ON later.campaign_id = earlier.campaign_id AND later.week_start = earlier.week_start + 7
WHERE earlier.cents > 0
  AND later.week_start IN (SELECT week_start FROM exact_campaign_days GROUP BY ALL
                           HAVING count(DISTINCT date_day) = 7 ORDER BY ALL DESC LIMIT 4)

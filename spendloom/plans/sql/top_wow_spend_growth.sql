-- uses: exact_wide
WITH full_weeks AS (
    SELECT campaign_id, campaign_name, week_start, (sum(spend_usd) * 100)::HUGEINT AS cents
    FROM exact_wide
    GROUP BY ALL HAVING count(DISTINCT date_day) = 7
)
SELECT later.campaign_id, later.campaign_name, later.week_start,
       earlier.cents / 100 AS prev_week_spend_usd, later.cents / 100 AS this_week_spend_usd,
       round(10000 * (later.cents - earlier.cents) // earlier.cents / 10) / 10 AS wow_growth_pct
FROM full_weeks AS later
ASOF JOIN full_weeks AS earlier
    ON later.campaign_id IS NOT DISTINCT FROM earlier.campaign_id
   AND later.week_start > earlier.week_start
WHERE earlier.cents > 0
  AND later.week_start IN (
      SELECT week_start FROM exact_wide WHERE date_day IS NOT NULL
      GROUP BY ALL HAVING count(DISTINCT (campaign_id, date_day)) >= 7
      ORDER BY ALL DESC LIMIT 4)
ORDER BY 6 DESC NULLS LAST, 1 NULLS LAST, 3
LIMIT 10

WITH weeks AS (
    SELECT campaign_id, campaign_name, week_start,
           sum(spend_usd::DECIMAL(18, 2))::DECIMAL(18, 2) AS spend,
           bit_count(bit_or(shiftleft(1, weekday(date_day)))) AS days
    FROM {marts}.mart_campaign_performance
    WHERE date_day IS NOT NULL
    GROUP BY ALL
)
SELECT campaign_id, campaign_name, week_start,
       double(before) AS prev_week_spend_usd, double(spend) AS this_week_spend_usd,
       double(100 * round(try_divide(spend - before, before), 3)) AS wow_growth_pct
FROM (SELECT *, lag(spend) OVER (PARTITION BY campaign_id ORDER BY week_start) AS before
      FROM weeks WHERE days = 7)
SEMI JOIN (SELECT week_start FROM weeks GROUP BY ALL HAVING sum(days) >= 7
           ORDER BY ALL DESC LIMIT 4) USING (week_start)
WHERE before > 0
ORDER BY wow_growth_pct DESC, campaign_id NULLS LAST, week_start
LIMIT 10

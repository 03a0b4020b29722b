-- uses: cumulative_spend campaign_plans
SELECT DISTINCT ON (campaign_id, threshold_pct)
       campaign_id, threshold_pct, budget::DOUBLE AS budget_usd, date_day AS crossed_on,
       so_far::DOUBLE AS cumulative_spend_usd
FROM cumulative_spend
NATURAL JOIN (SELECT *, unnest([50, 80, 100]) AS threshold_pct FROM campaign_plans WHERE budget > 0)
WHERE 100 * so_far > threshold_pct * budget
ORDER BY date_day

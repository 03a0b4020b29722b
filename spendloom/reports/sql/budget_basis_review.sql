-- uses: exact_fact campaign_plans
WITH totals AS (
    SELECT campaign_id, platform, month_start, sum(ifnull(spend_usd, 0))::DOUBLE AS spend
    FROM exact_fact
    WHERE date_day IS NOT NULL
    GROUP BY campaign_id, GROUPING SETS ((), (platform), (month_start))
)
SELECT campaign_id, budget::DOUBLE AS budget_usd,
       ifnull(max(spend) FILTER (platform IS NULL AND month_start IS NULL), 0)
           AS lifetime_spend_usd,
       ifnull(max(spend) FILTER (platform IS NOT NULL), 0) AS top_platform_spend_usd,
       ifnull(max(spend) FILTER (month_start IS NOT NULL), 0) AS top_month_spend_usd,
       lifetime_spend_usd > budget_usd AS over_lifetime,
       top_platform_spend_usd > budget_usd AS over_per_platform,
       top_month_spend_usd > budget_usd AS over_monthly
FROM campaign_plans LEFT JOIN totals USING (campaign_id)
WHERE budget IS NOT NULL
GROUP BY campaign_id, budget

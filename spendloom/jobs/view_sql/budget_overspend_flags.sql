WITH spent AS (
    SELECT campaign_id, sum(spend_usd::DECIMAL(18, 2)) AS lifetime
    FROM {marts}.fct_ad_performance_daily
    GROUP BY ALL
)
SELECT campaign_id, campaign_name, product_line, region, budget_usd,
       double(spend) AS total_spend_usd, double(round(spend - budget, 2)) AS spend_over_budget_usd,
       double(100 * round(try_divide(spend, budget), 3)) AS pct_of_budget,
       decode(spend > budget, true, 'OVER_BUDGET', false, 'WITHIN_BUDGET', 'NO_BUDGET_ON_RECORD')
           AS budget_status
FROM (SELECT *, zeroifnull(lifetime)::DECIMAL(18, 2) AS spend, budget_usd::DECIMAL(24, 6) AS budget
      FROM {marts}.dim_campaign
      LEFT JOIN spent USING (campaign_id))

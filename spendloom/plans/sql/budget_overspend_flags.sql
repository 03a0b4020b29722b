-- uses: dim_campaign exact_fact
SELECT campaign_id, campaign_name, product_line, region, budget_usd,
       spent::DOUBLE AS total_spend_usd,
       round(spent - budget, 2)::DOUBLE AS spend_over_budget_usd,
       round((spent * 10000000000)::HUGEINT // nullif(budget * 1000000, 0)::HUGEINT / 10) / 10
           AS pct_of_budget,
       if(has_budget, if(spent <= budget, 'WITHIN_BUDGET', 'OVER_BUDGET'), 'NO_BUDGET_ON_RECORD')
           AS budget_status
FROM (SELECT *, budget_usd::DECIMAL(24, 6) AS budget,
             (SELECT ifnull(sum(spend_usd), 0)::DECIMAL(26, 6) FROM exact_fact
              WHERE campaign_id = dim_campaign.campaign_id) AS spent
      FROM dim_campaign)

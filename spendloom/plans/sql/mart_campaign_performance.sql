-- uses: exact_wide
SELECT date_day, month_start, week_start, platform, campaign_id, campaign_name, brand, product_line,
       region, budget_usd, has_budget, campaign_start_date, campaign_end_date, impressions, clicks,
       COLUMNS(['spend_usd', 'conversions', 'conversion_value_usd'])::DOUBLE
FROM exact_wide

-- Every row of the four marts, with its day, its entity and its control amount.
-- uses: exact_fact exact_wide
SELECT 1 AS step_no, 'dim_campaign' AS table_name, NULL::DATE AS date_day, campaign_id AS entity,
       budget_usd::DECIMAL(28, 6) AS amount
FROM campaign_metadata
UNION ALL
SELECT 2, 'fct_ad_performance_daily', date_day, campaign_id, spend_usd::DECIMAL(28, 6)
FROM exact_fact
UNION ALL
SELECT 3, 'fct_store_visits_daily', report_date, dma_code, attributed_visits FROM store_visits
UNION ALL
SELECT 4, 'mart_campaign_performance', date_day, campaign_id, spend_usd::DECIMAL(28, 6)
FROM exact_wide

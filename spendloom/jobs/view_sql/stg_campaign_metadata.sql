SELECT campaign_id, brand, product_line, region, campaign_start_date, campaign_end_date, budget_usd
FROM {raw}.campaign_metadata

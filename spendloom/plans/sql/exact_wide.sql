-- The wide table with exact decimals.
-- uses: exact_fact dim_campaign
FROM exact_fact NATURAL LEFT JOIN dim_campaign

WITH cells AS (
    SELECT campaign_id, count(*) OVER (PARTITION BY campaign_id) AS listings, budget_usd,
           unnest(['brand', 'product_line', 'region', 'campaign_start_date', 'campaign_end_date',
                   'budget_usd']) AS attribute,
           unnest([brand, product_line, region, campaign_start_date::VARCHAR,
                   campaign_end_date::VARCHAR,
                   budget_usd::VARCHAR::DECIMAL(28, 6)::VARCHAR]) AS text
    FROM campaign_metadata
    WHERE campaign_id IS NOT NULL
)
SELECT campaign_id, listings, attribute,
       first(text ORDER BY amount, text) AS least_value,
       last(text ORDER BY amount, text) AS greatest_value
FROM (SELECT *, if(attribute = 'budget_usd', budget_usd, 0) AS amount FROM cells)
WHERE text IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (amount, text)) > 1

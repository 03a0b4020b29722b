-- uses: exact_fact
SELECT campaign_id,
       CASE count(listed) WHEN 0 THEN 'no_metadata'
                          WHEN 1 THEN if(count(platform) = 0, 'no_activity', NULL)
                          ELSE 'repeated_metadata' END AS problem,
       count(listed) AS metadata_rows, count(platform) AS fact_rows,
       ifnull(sum(spend_usd), 0)::DOUBLE AS spend_usd,
       min(date_day) AS first_day, max(date_day) AS last_day
FROM (FROM exact_fact UNION ALL BY NAME SELECT campaign_id, true AS listed FROM campaign_metadata)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
HAVING problem IS NOT NULL

-- uses: reported_names
WITH RECURSIVE carried AS (
    SELECT DISTINCT campaign_id, nullif(lower(trim(campaign_name, ' ')), '') AS name
    FROM reported_names WHERE campaign_id IS NOT NULL
), related AS (
    SELECT campaign_id, campaign_id AS relative_id FROM carried
    UNION
    SELECT related.campaign_id, namesake.campaign_id
    FROM related
    JOIN carried ON carried.campaign_id = relative_id
    JOIN carried AS namesake USING (name)
)
SELECT campaign_id, min(relative_id) AS family_id, count(DISTINCT relative_id) AS family_size
FROM related
GROUP BY ALL

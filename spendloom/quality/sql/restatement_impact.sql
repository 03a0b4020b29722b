-- uses: exact_fact delivered_fact
WITH versions AS (
    SELECT date_day, platform, campaign_id, ifnull(landed_on, DATE '0001-01-01') AS known_from,
           landed_on, ifnull(spend_usd, 0) AS spend, ifnull(conversions, 0) AS won
    FROM (FROM exact_fact UNION ALL BY NAME FROM delivered_fact)
    WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL
)
SELECT platform, (later.landed_on - date_day)::INTEGER AS age_days,
       count(*) - count(earlier.spend) AS new_versions, count(earlier.spend) AS restated_versions,
       count(*) FILTER (later.spend != earlier.spend OR later.won != earlier.won)
           AS changed_versions,
       ifnull(sum(later.spend - earlier.spend), 0)::DOUBLE AS spend_change_usd,
       ifnull(sum(later.won - earlier.won), 0)::DOUBLE AS conversions_change
FROM (SELECT * REPLACE (known_from - 1 AS known_from) FROM versions WHERE landed_on IS NOT NULL)
    AS later
ASOF LEFT JOIN versions AS earlier USING (date_day, platform, campaign_id, known_from)
GROUP BY ALL

-- uses: exact_campaign_days fct_store_visits_daily
WITH weights AS (
    SELECT date_trunc('week', date_day)::DATE AS week_start, region,
           sum(attributed_visits) AS weight, sum(weight) OVER (PARTITION BY week_start) AS whole
    FROM fct_store_visits_daily WHERE region IS NOT NULL
    GROUP BY week_start, region HAVING weight > 0
), claims AS (
    SELECT *, ifnull(abs(cents) * weight // whole, abs(cents)) AS certain,
           abs(cents) * weight % whole AS remainder
    FROM (SELECT campaign_id, week_start, (sum(spend) * 100)::HUGEINT AS cents
          FROM exact_campaign_days
          WHERE campaign_id IN (SELECT campaign_id FROM campaign_metadata WHERE region = 'National')
          GROUP BY ALL)
    LEFT JOIN weights USING (week_start)
)
SELECT campaign_id, week_start, region,
       sign(cents) * (certain + (row_number() OVER (regions ORDER BY remainder DESC, region)
                                 <= abs(cents) - sum(certain) OVER regions)::INTEGER) / 100
           AS allocated_spend_usd
FROM claims
WINDOW regions AS (PARTITION BY campaign_id, week_start)

-- uses: exact_fact scheduled_days
WITH states AS (
    FROM (SELECT *, true AS is_scheduled FROM scheduled_days)
    FULL JOIN (SELECT DISTINCT campaign_id, date_day, true AS is_spending FROM exact_fact
               WHERE campaign_id IS NOT NULL AND spend_usd > 0) USING (campaign_id, date_day)
)
SELECT date_day, count(is_scheduled) AS scheduled, count(is_spending) AS spending,
       count(is_scheduled) FILTER (is_spending IS NULL) AS dark,
       count(is_spending) FILTER (is_scheduled IS NULL) AS unscheduled
FROM (SELECT DISTINCT date_day FROM exact_fact WHERE date_day IS NOT NULL)
LEFT JOIN states USING (date_day)
GROUP BY ALL

-- uses: priced_meta_rows
WITH dated AS (
    SELECT campaign_id, report_date, ifnull(dollars, 0) AS spend,
           ifnull((timestamp_pst AT TIME ZONE 'America/Los_Angeles' AT TIME ZONE 'UTC')::DATE,
                  report_date) AS utc_day
    FROM priced_meta_rows
    WHERE campaign_id IS NOT NULL AND report_date IS NOT NULL
)
SELECT campaign_id, date_day, ifnull(reported, 0)::DOUBLE AS reported_spend_usd,
       ifnull(utc, 0)::DOUBLE AS utc_spend_usd, ifnull(moved, 0) AS rows_moved_in
FROM (SELECT campaign_id, report_date AS date_day, sum(spend) AS reported FROM dated GROUP BY ALL)
FULL JOIN (SELECT campaign_id, utc_day AS date_day, sum(spend) AS utc,
                  count(*) FILTER (utc_day != report_date) AS moved
           FROM dated GROUP BY ALL) USING (campaign_id, date_day)

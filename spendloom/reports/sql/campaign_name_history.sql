-- uses: reported_names
WITH renames AS (
    SELECT platform, campaign_id, report_date, max(campaign_name) AS name
    FROM reported_names WHERE COLUMNS(*) IS NOT NULL
    GROUP BY platform, campaign_id, report_date
    QUALIFY name IS DISTINCT FROM
        lag(name) OVER (PARTITION BY platform, campaign_id ORDER BY report_date)
)
SELECT platform, campaign_id, row_number() OVER in_order::INTEGER AS version_no,
       name AS campaign_name, report_date AS valid_from,
       lead(report_date) OVER in_order - 1 AS valid_to, valid_to IS NULL AS is_current
FROM renames
WINDOW in_order AS (PARTITION BY platform, campaign_id ORDER BY report_date)

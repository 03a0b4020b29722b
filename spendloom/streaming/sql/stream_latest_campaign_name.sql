-- uses: reported_names
SELECT campaign_id, last(campaign_name ORDER BY report_date, campaign_name) AS campaign_name,
       max(report_date) AS name_date, count(DISTINCT campaign_name) AS names_seen
FROM reported_names
WHERE COLUMNS(*) IS NOT NULL
GROUP BY campaign_id

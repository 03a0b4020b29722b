-- uses: reported_names
SELECT campaign_id, final_name AS campaign_name, name_date,
       CASE WHEN starting_name IS NULL THEN 'added' WHEN starting_name = final_name THEN 'unchanged'
            ELSE 'renamed' END AS name_status
FROM (
    SELECT campaign_id, max(report_date) AS name_date,
           last(campaign_name ORDER BY report_date, landed_on NULLS FIRST, campaign_name)
               AS final_name,
           last(campaign_name ORDER BY report_date, campaign_name) FILTER (landed_on IS NULL)
               AS starting_name
    FROM (FROM reported_names
          UNION ALL BY NAME FROM meta_ads_deliveries
          UNION ALL BY NAME FROM google_ads_deliveries)
    WHERE COLUMNS(['campaign_id', 'report_date', 'campaign_name']) IS NOT NULL
    GROUP BY ALL)

-- uses: staged_ads
SELECT campaign_id,
       (SELECT campaign_name_raw FROM staged_ads WHERE staged_ads.campaign_id = sheet.campaign_id
        ORDER BY date_day DESC NULLS LAST, campaign_name_raw DESC NULLS LAST LIMIT 1)
           AS campaign_name,
       * EXCLUDE (campaign_id),
       NOT budget_usd IS NULL AS has_budget
FROM campaign_metadata AS sheet

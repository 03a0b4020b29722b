-- uses: exact_fact scheduled_days
SELECT campaign_id, side, count(DISTINCT date_day) AS days, min(date_day) AS first_day,
       max(date_day) AS last_day, sum(spend_usd)::DOUBLE AS spend_usd
FROM (SELECT *, (SELECT if(bool_and((campaign_start_date > date_day) IS TRUE), 'early', 'late')
                 FROM campaign_metadata WHERE campaign_id = exact_fact.campaign_id) AS side
      FROM exact_fact)
SEMI JOIN campaign_metadata USING (campaign_id)
ANTI JOIN scheduled_days USING (campaign_id, date_day)
WHERE date_day IS NOT NULL AND spend_usd > 0
GROUP BY ALL

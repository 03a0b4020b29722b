-- Every pair of a listed campaign and a date of the fact that one of its listings covers.
-- uses: exact_fact
SELECT DISTINCT campaign_id, date_day
FROM campaign_metadata
JOIN (SELECT DISTINCT date_day FROM exact_fact WHERE date_day IS NOT NULL)
  ON (campaign_start_date <= date_day) IS NOT FALSE AND (date_day <= campaign_end_date) IS NOT FALSE
WHERE campaign_id IS NOT NULL

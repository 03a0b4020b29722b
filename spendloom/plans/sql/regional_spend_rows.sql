-- Wide rows under each region that they count for.
-- uses: exact_wide
SELECT reached AS region, date_day, week_start, platform, spend_usd
FROM exact_wide
JOIN (SELECT 'National' AS region, region AS reached FROM dma_region_map
      UNION VALUES ('East', 'East'), ('West', 'West')) USING (region)

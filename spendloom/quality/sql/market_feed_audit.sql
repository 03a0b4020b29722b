SELECT dma_code, region,
       CASE WHEN region IS NULL THEN 'unmapped' WHEN count(copies) = 0 THEN 'unmeasured'
            ELSE 'mapped' END AS status,
       count(copies) AS visit_rows, ifnull(sum(attributed_visits), 0)::BIGINT AS visits,
       count(DISTINCT report_date) FILTER (copies > 1) AS repeated_days,
       count(*) FILTER (feed.dma_name != dma_region_map.dma_name) AS name_mismatches
FROM (SELECT *, count(*) OVER (PARTITION BY dma_code, report_date) AS copies FROM store_visits)
    AS feed
FULL JOIN dma_region_map USING (dma_code)
GROUP BY dma_code, region

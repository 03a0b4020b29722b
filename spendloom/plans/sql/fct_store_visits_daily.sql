SELECT report_date AS date_day, dma_code, dma_name,
       (SELECT region FROM dma_region_map WHERE dma_code = store_visits.dma_code) AS region,
       attributed_visits, attribution_window_days
FROM store_visits

SELECT report_date AS date_day, dma_code, dma_name, attributed_visits, attribution_window_days
FROM {raw}.store_visits

-- uses: fct_store_visits_daily
SELECT dma_code, date_trunc('week', date_day)::DATE AS week_start, region,
       ifnull(sum(visits) FILTER (span = 7), 0)::BIGINT AS visits_7d,
       ifnull(sum(visits) FILTER (span = 14), 0)::BIGINT AS visits_14d,
       ifnull(sum(visits) FILTER (span = 28), 0)::BIGINT AS visits_28d,
       ifnull(sum(visits), 0)::BIGINT - visits_7d - visits_14d - visits_28d AS visits_other,
       count(DISTINCT date_day) FILTER (visits IS NOT NULL) AS measured_days,
       count(DISTINCT span) > 1 AS mixed_windows
FROM (SELECT *, attributed_visits AS visits, attribution_window_days AS span
      FROM fct_store_visits_daily)
WHERE dma_code IS NOT NULL AND date_day IS NOT NULL
GROUP BY dma_code, week_start, region

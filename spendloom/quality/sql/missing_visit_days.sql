WITH measured AS (
    SELECT dma_code, report_date FROM store_visits
    WHERE COLUMNS(['dma_code', 'report_date', 'attributed_visits']) IS NOT NULL
), expected AS (
    SELECT dma_code, (SELECT max(report_date) FROM measured) AS final_day,
           unnest(generate_series(min(report_date), (SELECT max(report_date) FROM measured),
                                  INTERVAL 1 DAY))::DATE AS report_date
    FROM measured GROUP BY dma_code
), missed AS (
    SELECT *, report_date - row_number() OVER (PARTITION BY dma_code ORDER BY report_date)::INTEGER
                  AS run
    FROM expected ANTI JOIN measured USING (dma_code, report_date)
)
SELECT dma_code, min(report_date) AS gap_start, max(report_date) AS gap_end,
       count(*) AS missing_days, bool_or(report_date = final_day) AS ongoing
FROM missed
GROUP BY dma_code, run

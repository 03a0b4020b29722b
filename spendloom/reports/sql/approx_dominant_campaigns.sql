SELECT date_trunc('month', report_date)::DATE AS month_start, campaign_id,
       count(*) AS estimated_rows,
       sum(estimated_rows) OVER (PARTITION BY month_start)::BIGINT AS month_rows
FROM meta_ads_daily
WHERE report_date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY month_start, campaign_id
QUALIFY 100 * estimated_rows >= month_rows

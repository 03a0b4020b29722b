WITH dated AS (
    SELECT 'meta_ads_daily' AS table_name, report_date FROM meta_ads_daily
    UNION ALL SELECT 'google_ads_daily', report_date FROM google_ads_daily
    UNION ALL SELECT 'store_visits', report_date FROM store_visits
), calendar AS (
    SELECT table_name, min(report_date) AS first_day,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS date_day
    FROM dated GROUP BY table_name
), counted AS (
    SELECT calendar.*, count(*) FILTER (report_date = date_day) AS row_count,
           count(*) FILTER (report_date < date_day) AS week_before
    FROM calendar
    LEFT JOIN dated ON dated.table_name = calendar.table_name
                   AND report_date BETWEEN date_day - 7 AND date_day
    GROUP BY ALL
)
SELECT table_name, date_day, row_count,
       if(date_day - first_day >= 7, week_before / 7, NULL) AS baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline'
            WHEN 7 * row_count < 0.5 * week_before THEN 'low'
            WHEN 7 * row_count > 1.5 * week_before THEN 'high' ELSE 'ok' END AS status
FROM counted

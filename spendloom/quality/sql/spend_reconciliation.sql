-- uses: staged_ads exact_fact exact_wide
WITH layers (depth, layer, platform, date_day, amount) AS (
    SELECT 1, 'raw', 'meta', report_date, spend_usd::DECIMAL(28, 6) FROM meta_ads_daily
    UNION ALL SELECT 1, 'raw', 'google', report_date, cost_micros * 0.000001 FROM google_ads_daily
    UNION ALL SELECT 2, 'staging', platform, date_day, spend_usd FROM staged_ads
    UNION ALL SELECT 3, 'fact', platform, date_day, spend_usd::DECIMAL(28, 6) FROM exact_fact
    UNION ALL SELECT 4, 'mart', platform, date_day, spend_usd::DECIMAL(28, 6) FROM exact_wide
)
SELECT platform, month_start, layer, row_count, total::DOUBLE AS spend,
       (total - lag(total) OVER (PARTITION BY platform, month_start ORDER BY depth))::DOUBLE
           AS spend_change
FROM (SELECT platform, date_trunc('month', date_day)::DATE AS month_start, depth, layer,
             count(*) AS row_count, sum(ifnull(amount, 0)) AS total
      FROM layers GROUP BY ALL)

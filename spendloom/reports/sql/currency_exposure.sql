-- uses: priced_meta_rows
SELECT date_trunc('month', report_date)::DATE AS month_start, reported_currency,
       CASE WHEN currency IS NULL THEN 'defaulted' WHEN listed_rate IS NULL THEN 'unlisted'
            ELSE 'listed' END AS rate_source,
       count(*) AS row_count, count(DISTINCT campaign_id) AS campaigns,
       sum(spend_usd::DECIMAL(24, 6))::DOUBLE AS spend_local, sum(dollars)::DOUBLE AS spend_usd
FROM priced_meta_rows
GROUP BY ALL

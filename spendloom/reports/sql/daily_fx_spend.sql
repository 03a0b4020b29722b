-- uses: priced_meta_rows
WITH quoted AS (
    SELECT *, (SELECT max({'day': rate_date, 'rate': usd_per_unit}) FROM fx_rates_daily
               WHERE fx_rates_daily.currency = reported_currency AND usd_per_unit IS NOT NULL
                 AND rate_date BETWEEN report_date - 7 AND report_date) AS quote
    FROM priced_meta_rows
), rated AS (
    SELECT *, coalesce(quote.rate, listed_rate, 1) AS usd_per_unit FROM quoted
)
SELECT report_date AS date_day, campaign_id, reported_currency,
       CASE WHEN quote IS NOT NULL THEN 'daily' WHEN listed_rate IS NOT NULL THEN 'fixed'
            ELSE 'none' END AS rate_source,
       quote.day AS rate_date, usd_per_unit, sum(spend_usd::DECIMAL(24, 6))::DOUBLE AS spend_local,
       sum(round(spend_usd::DECIMAL(24, 6) * usd_per_unit::DECIMAL(13, 6), 2))::DOUBLE AS spend_usd
FROM rated
GROUP BY ALL

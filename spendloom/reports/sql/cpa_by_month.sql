-- uses: exact_wide
SELECT month_start, sum(spend_usd)::DOUBLE AS total_spend_usd,
       sum(conversions)::DOUBLE AS total_conversions,
       total_spend_usd / nullif(total_conversions, 0) AS cpa_usd
FROM exact_wide
GROUP BY month_start

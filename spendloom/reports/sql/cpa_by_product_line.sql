-- uses: exact_wide cpa_by_month
SELECT line.*, line.total_spend_usd / nullif(line.total_conversions, 0) AS cpa_usd,
       cpa_by_month.cpa_usd AS month_cpa_usd
FROM (SELECT product_line, month_start, sum(spend_usd)::DOUBLE AS total_spend_usd,
             sum(conversions)::DOUBLE AS total_conversions
      FROM exact_wide GROUP BY ALL) AS line
JOIN cpa_by_month ON line.month_start IS NOT DISTINCT FROM cpa_by_month.month_start

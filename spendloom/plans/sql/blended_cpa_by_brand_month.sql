-- uses: exact_wide
SELECT brand, month_start, spend::DOUBLE AS total_spend_usd,
       round(won, 2)::DOUBLE AS total_conversions,
       round((spend * 1000000000)::HUGEINT // nullif(won * 1000000, 0)::HUGEINT / 10) / 100
           AS blended_cpa_usd
FROM (SELECT brand, month_start, sum(spend_usd) AS spend, sum(conversions) AS won
      FROM exact_wide GROUP BY ALL)

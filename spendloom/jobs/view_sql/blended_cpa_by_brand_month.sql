SELECT brand, month_start, double(spend) AS total_spend_usd,
       double(round(won, 2)) AS total_conversions,
       double(round(try_divide(spend, won), 2)) AS blended_cpa_usd
FROM (SELECT brand, month_start, sum(spend_usd::DECIMAL(18, 2))::DECIMAL(18, 2) AS spend,
             sum(conversions::DECIMAL(24, 6))::DECIMAL(24, 6) AS won
      FROM {marts}.mart_campaign_performance
      GROUP BY ALL)

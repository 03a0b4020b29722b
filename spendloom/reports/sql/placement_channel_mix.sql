-- uses: staged_ads
SELECT month_start, platform, objective, channel, spend::DOUBLE AS spend_usd,
       won::DOUBLE AS conversions, spend::DOUBLE / nullif(won, 0) AS cpa_usd,
       spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY month_start), 0) AS spend_share
FROM (SELECT date_trunc('month', date_day)::DATE AS month_start, platform, objective,
             lower(if(platform = 'meta', placement, channel_type)) AS channel,
             sum(spend_usd) AS spend, sum(conversions) AS won
      FROM staged_ads WHERE date_day IS NOT NULL GROUP BY ALL)

-- uses: staged_ads
SELECT campaign_id,
       row_number() OVER (campaign ORDER BY won DESC, spend, ad_id)::INTEGER AS ad_rank,
       ad_id, won::DOUBLE AS conversions, spend::DOUBLE AS spend_usd,
       spend::DOUBLE / nullif(won, 0) AS cpa_usd,
       won::DOUBLE / nullif(sum(won) OVER campaign, 0) AS conversion_share
FROM (SELECT campaign_id, ad_id, sum(conversions) AS won, sum(ifnull(spend_usd, 0)) AS spend
      FROM staged_ads WHERE campaign_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ALL)
WINDOW campaign AS (PARTITION BY campaign_id)
QUALIFY ad_rank <= 3

-- uses: exact_fact
SELECT date_day, platform, campaign_id, spend_usd::DOUBLE AS spend_usd,
       if(date_day IS NULL OR campaign_id IS NULL, 'null_key',
          CASE (SELECT count(*) FROM campaign_metadata WHERE campaign_id = exact_fact.campaign_id)
              WHEN 0 THEN 'unknown_campaign'
              WHEN 1 THEN if(spend_usd < 0, 'negative_spend', 'published')
              ELSE 'ambiguous_campaign' END) AS outcome
FROM exact_fact

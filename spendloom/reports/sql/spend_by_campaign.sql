-- uses: exact_wide
SELECT ifnull(platform, 'all') AS platform_filter, campaign_id, campaign_name,
       sum(spend_usd)::DOUBLE AS spend_usd
FROM exact_wide
GROUP BY campaign_id, campaign_name, ROLLUP (platform)

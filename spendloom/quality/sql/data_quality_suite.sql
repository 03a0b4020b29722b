-- uses: fct_ad_performance_daily stg_google_ads
WITH fact AS (FROM fct_ad_performance_daily)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS all_passed
FROM (
    SELECT 1 AS check_no, 'fact_grain' AS check_name, count(*) FILTER (copies > 1) AS violations
    FROM (SELECT count(*) AS copies FROM fact GROUP BY date_day, platform, campaign_id)
    UNION ALL
    SELECT 2, 'surrogate_key', ifnull(sum(if(sk IS NULL, 2 * copies, copies - 1)), 0)::BIGINT
    FROM (SELECT ad_performance_sk AS sk, count(*) AS copies FROM fact GROUP BY ALL)
    UNION ALL
    SELECT 3, 'dimension_key', ifnull(sum(if(campaign_id IS NULL, copies, copies - 1)), 0)::BIGINT
    FROM (SELECT campaign_id, count(*) AS copies FROM campaign_metadata GROUP BY ALL)
    UNION ALL
    SELECT 4, 'fact_in_dimension', count(*)
    FROM fact ANTI JOIN campaign_metadata USING (campaign_id)
    UNION ALL
    SELECT 5, 'google_dedup', count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM stg_google_ads GROUP BY date_day, campaign_id)
    UNION ALL
    SELECT 6, 'negative_spend', count(*) FROM fact WHERE spend_usd < 0
)

-- uses: spend_vs_store_visits
SELECT region, count(*) AS weeks,
       CASE WHEN count(DISTINCT weekly_spend_usd) > 1 AND count(DISTINCT weekly_visits) > 1
            THEN corr(weekly_spend_usd, weekly_visits) END AS correlation,
       CASE WHEN count(spend_per_visit_usd) > 1
            THEN regr_slope(spend_per_visit_usd, (week_start - DATE '1970-01-01') / 7) END
           AS spend_per_visit_trend
FROM spend_vs_store_visits
WHERE weekly_spend_usd IS NOT NULL AND weekly_visits IS NOT NULL
GROUP BY region

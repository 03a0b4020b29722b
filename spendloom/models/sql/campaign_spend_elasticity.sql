-- uses: exact_campaign_days
SELECT campaign_id, count(*) AS days,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 THEN if(count(DISTINCT y) > 1, regr_slope(y, x), 0) END
           AS elasticity,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (SELECT campaign_id, ln(spend) AS x, ln(conversions) AS y
      FROM exact_campaign_days WHERE spend > 0 AND conversions > 0)
GROUP BY campaign_id
HAVING days >= 14

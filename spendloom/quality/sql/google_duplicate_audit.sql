SELECT campaign_id, report_date, count(*) AS copies, count(DISTINCT report) AS distinct_rows,
       count(DISTINCT [cost_micros]) > 1 AS cost_differs,
       count(DISTINCT [conversions]) > 1 AS conversions_differ,
       first(cost_micros ORDER BY impressions DESC NULLS LAST, cost_micros DESC NULLS LAST)
           AS kept_cost_micros,
       (sum(ifnull(cost_micros, 0)) - ifnull(kept_cost_micros, 0))::BIGINT AS dropped_cost_micros
FROM google_ads_daily AS report
GROUP BY campaign_id, report_date
HAVING copies > 1

SELECT campaign_id, ad_id, min(report_date) AS run_start, max(report_date) AS run_end,
       sum(impressions)::BIGINT AS impressions, sum(ifnull(clicks, 0))::BIGINT AS clicks
FROM (SELECT *, dense_rank() OVER (PARTITION BY campaign_id, ad_id ORDER BY report_date) AS nth_day
      FROM meta_ads_daily
      WHERE COLUMNS(['report_date', 'campaign_id', 'ad_id']) IS NOT NULL AND impressions > 0)
GROUP BY campaign_id, ad_id, report_date - nth_day::INTEGER

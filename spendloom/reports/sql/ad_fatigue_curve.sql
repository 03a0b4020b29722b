WITH curve AS (
    SELECT date_trunc('month', launch)::DATE AS launch_month, lower(placement) AS placement,
           ((report_date - launch) // 7)::INTEGER AS age_weeks,
           count(DISTINCT (campaign_id, ad_id)) AS ads,
           sum(COLUMNS(['impressions', 'clicks']))::BIGINT, sum(clicks) / sum(impressions) AS ctr
    FROM (SELECT *, min(report_date) OVER (PARTITION BY campaign_id, ad_id) AS launch
          FROM meta_ads_daily
          WHERE COLUMNS(['report_date', 'campaign_id', 'ad_id', 'clicks']) IS NOT NULL
            AND impressions > 0)
    GROUP BY ALL
)
SELECT curve.*, curve.ctr / nullif(fresh.ctr, 0) AS ctr_index
FROM curve
LEFT JOIN curve AS fresh
  ON fresh.age_weeks = 0 AND fresh.launch_month = curve.launch_month
 AND fresh.placement IS NOT DISTINCT FROM curve.placement

-- uses: exact_fact
SELECT campaign_id, week_start,
       count(meta.platform || google.platform) AS shared_days,
       count(*) - count(google.platform) AS meta_only_days,
       count(*) - count(meta.platform) AS google_only_days,
       sum(meta.spend_usd)::DOUBLE AS meta_spend_usd,
       sum(google.spend_usd)::DOUBLE AS google_spend_usd,
       meta_spend_usd / nullif(sum(meta.conversions), 0) AS meta_cpa_usd,
       google_spend_usd / nullif(sum(google.conversions), 0) AS google_cpa_usd
FROM (FROM exact_fact WHERE platform = 'meta') AS meta
FULL JOIN (FROM exact_fact WHERE platform = 'google') AS google
    USING (campaign_id, week_start, date_day)
WHERE campaign_id IS NOT NULL AND date_day IS NOT NULL
GROUP BY campaign_id, week_start

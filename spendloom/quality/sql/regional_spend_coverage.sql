-- uses: exact_wide spend_vs_store_visits
SELECT week_start,
       sum(if(kind = 'national', spend, 0))::DOUBLE AS national_spend_usd,
       sum(if(kind = 'local', spend, 0))::DOUBLE AS local_spend_usd,
       sum(if(kind = 'other', spend, 0))::DOUBLE AS other_region_spend_usd,
       sum(if(kind = 'none', spend, 0))::DOUBLE AS no_region_spend_usd,
       sum(if(kind IN ('national', 'local') AND NOT is_compared, spend, 0))::DOUBLE
           AS no_visits_spend_usd,
       sum(spend)::DOUBLE AS spend_usd,
       sum(if(kind IN ('other', 'none') OR NOT is_compared, spend, 0)) / nullif(sum(spend), 0)
           AS left_out_share
FROM (SELECT week_start, ifnull(spend_usd, 0) AS spend,
             CASE WHEN region IS NULL THEN 'none' WHEN region = 'National' THEN 'national'
                  WHEN region IN ('East', 'West') THEN 'local' ELSE 'other' END AS kind,
             EXISTS (FROM spend_vs_store_visits AS answer
                     WHERE answer.week_start = exact_wide.week_start
                       AND exact_wide.region IN ('National', answer.region)) AS is_compared
      FROM exact_wide)
WHERE week_start IS NOT NULL
GROUP BY ALL

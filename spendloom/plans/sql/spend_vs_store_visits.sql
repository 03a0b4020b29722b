-- uses: regional_spend_rows fct_store_visits_daily
SELECT region, week_start, spend::DOUBLE AS weekly_spend_usd, visits::BIGINT AS weekly_visits,
       round((spend * 1000)::HUGEINT // nullif(visits, 0) / 10) / 100 AS spend_per_visit_usd
FROM (SELECT region, week_start, sum(spend_usd) AS spend FROM regional_spend_rows GROUP BY ALL)
NATURAL JOIN (
    SELECT region, date_trunc('week', date_day)::DATE AS week_start,
           sum(attributed_visits) AS visits
    FROM fct_store_visits_daily GROUP BY ALL)

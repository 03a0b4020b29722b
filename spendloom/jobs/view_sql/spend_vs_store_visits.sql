WITH visited AS (
    SELECT region, trunc(date_day, 'WEEK') AS week_start, sum(attributed_visits) AS weekly_visits
    FROM {marts}.fct_store_visits_daily
    WHERE region IS NOT NULL
    GROUP BY ALL
), sources AS (
    SELECT *, explode(array('National', if(region IN ('East', 'West'), region, NULL))) AS source
    FROM visited
), spent AS (
    SELECT region AS source, week_start, sum(spend_usd::DECIMAL(18, 2)) AS spend
    FROM {marts}.mart_campaign_performance
    GROUP BY mart_campaign_performance.region, week_start
)
SELECT region, week_start, double(sum(spend)) AS weekly_spend_usd, weekly_visits,
       double(round(try_divide(sum(spend)::DECIMAL(18, 2), weekly_visits), 2))
           AS spend_per_visit_usd
FROM sources
JOIN spent USING (source, week_start)
GROUP BY region, week_start, weekly_visits

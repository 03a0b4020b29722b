-- uses: staged_ads cumulative_spend
WITH dates AS (
    SELECT date_day, count(*) AS n, date_day - lag(date_day) OVER (ORDER BY date_day) AS gap
    FROM staged_ads
    WHERE date_day IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY date_day
), main_period AS (
    SELECT max(date_day) AS last_day
    FROM (SELECT *, count(*) FILTER (gap > 7) OVER (ORDER BY date_day) AS period FROM dates)
    GROUP BY period
    ORDER BY sum(n) DESC, period DESC
    LIMIT 1
), running AS (
    SELECT campaign_id, (FROM main_period) AS as_of,
           min(campaign_start_date) AS flight_start, max(campaign_end_date) AS flight_end,
           max(budget_usd) AS budget_usd
    FROM campaign_metadata
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id
), spent AS (
    SELECT campaign_id, as_of, flight_end, budget_usd, ifnull(sum(spend), 0) AS total,
           greatest(0, sum(spend) FILTER (as_of - date_day < 7)) AS last_week,
           min(date_day) FILTER (so_far > budget_usd::DECIMAL(28, 6)) AS crossed_on
    FROM running
    LEFT JOIN (FROM cumulative_spend WHERE date_day <= (FROM main_period)) USING (campaign_id)
    WHERE budget_usd > 0 AND as_of BETWEEN flight_start AND flight_end
    GROUP BY ALL
)
SELECT campaign_id, as_of, flight_end, budget_usd, total::DOUBLE AS spend_usd,
       last_week / 7 AS daily_burn_usd,
       total + (flight_end - as_of) * last_week / 7 AS projected_spend_usd,
       if(is_over, 'exhausted', if(due IS NULL, 'lasts', 'runs_out')) AS status,
       if(is_over, crossed_on, due) AS runs_out_on
FROM (SELECT *, total > budget_usd::DECIMAL(28, 6) AS is_over,
             as_of + (SELECT min(days)::INT
                      FROM unnest(generate_series(1, flight_end - as_of)) AS t(days)
                      WHERE 7 * total + days * last_week > 7 * budget_usd::DECIMAL(28, 6)) AS due
      FROM spent)

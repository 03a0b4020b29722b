-- uses: cumulative_spend campaign_plans
SELECT campaign_id, date_day, spend::DOUBLE AS spend_usd, so_far::DOUBLE AS cumulative_spend_usd,
       budget::DOUBLE * greatest(least(date_day, flight_end) - flight_start + 1, 0)
           / (flight_end - flight_start + 1) AS planned_spend_usd,
       cumulative_spend_usd / nullif(planned_spend_usd, 0) AS pace,
       so_far > budget AS over_budget
FROM cumulative_spend NATURAL JOIN campaign_plans
WHERE budget > 0 AND flight_start <= flight_end

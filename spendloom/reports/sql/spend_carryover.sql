-- uses: exact_fact
WITH RECURSIVE days AS (
    SELECT campaign_id, date_day + later::INTEGER AS date_day,
           sum(if(later = 0, spend_usd, 0))::DOUBLE AS spend_usd
    FROM (SELECT *, unnest(range(29)) AS later FROM exact_fact
          WHERE campaign_id IS NOT NULL AND date_day IS NOT NULL AND spend_usd > 0)
    GROUP BY ALL
), carried AS (
    SELECT days.*, spend_usd AS carryover_usd
    FROM days
    ANTI JOIN days AS yesterday
        ON days.campaign_id = yesterday.campaign_id AND days.date_day = yesterday.date_day + 1
    UNION ALL
    SELECT days.*, days.spend_usd + 0.8 * carryover_usd
    FROM carried
    JOIN days ON days.campaign_id = carried.campaign_id AND days.date_day = carried.date_day + 1
)
FROM carried

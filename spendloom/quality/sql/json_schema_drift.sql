WITH top_members AS (
    SELECT file_id, line_no, member.key AS member_path, member.type AS kind, member.value
    FROM landing_lines, json_each(if(json_valid(line_text), line_text, '{}')) AS member
    WHERE feed = 'google' AND regexp_matches(line_text, '^\s*\{')
      -- json_valid forgives trailing commas, NaN and infinities, which are not JSON.
      AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'),
                             ',\s*[}\]]|nan|inf', 'i')
), members AS (
    SELECT file_id, line_no, member_path, kind FROM top_members
    UNION ALL
    SELECT file_id, line_no, member_path || '.' || member.key, member.type
    FROM top_members, json_each(if(kind = 'OBJECT', top_members.value, '{}')) AS member
)
SELECT member_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT (file_id, line_no)) AS line_count, count(DISTINCT file_id) AS file_count,
       member_path IN ('date', 'timestamp_utc', 'campaign', 'metrics', 'campaign.id',
                       'campaign.name', 'campaign.advertising_channel_type', 'metrics.impressions',
                       'metrics.clicks', 'metrics.cost_micros', 'metrics.conversions',
                       'metrics.conversions_value_micros') AS declared
FROM members
GROUP BY ALL

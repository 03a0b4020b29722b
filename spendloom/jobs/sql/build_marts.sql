-- uses: mart_rows
SELECT table_name, date_day, count(*) AS row_count, count(DISTINCT entity) AS entities,
       sum(amount)::DOUBLE AS total
FROM mart_rows
GROUP BY ALL
